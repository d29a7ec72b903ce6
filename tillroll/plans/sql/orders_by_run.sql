-- Every run instant (a batch of any table) with each order's wide-table row in that run: brute force over runs.
with runs as (
  select distinct extracted_at run_at from (
    select extracted_at from cdc_stores union all select extracted_at from cdc_customers
    union all select extracted_at from cdc_products union all select extracted_at from cdc_employees
    union all select extracted_at from cdc_orders union all select extracted_at from cdc_order_items)),
o as (select r.run_at, x.* from runs r join cdc_orders x on x.extracted_at <= r.run_at
      qualify row_number() over (partition by r.run_at, x.order_id order by x.extracted_at desc) = 1),
i as (select * from (select r.run_at, x.* from runs r join cdc_order_items x on x.extracted_at <= r.run_at
      qualify row_number() over (partition by r.run_at, x.order_item_id order by x.extracted_at desc) = 1)
      where quantity > 0 and unit_price > 0),
c as (select r.run_at, x.customer_id, x.first_name, x.last_name from runs r join cdc_customers x on x.extracted_at <= r.run_at
      qualify row_number() over (partition by r.run_at, x.customer_id order by x.extracted_at desc) = 1),
s as (select distinct r.run_at, x.store_id from runs r join cdc_stores x on x.extracted_at <= r.run_at),
e as (select distinct r.run_at, x.employee_id from runs r join cdc_employees x on x.extracted_at <= r.run_at),
p as (select * from (select r.run_at, x.* from runs r join cdc_products x on x.extracted_at <= r.run_at
      qualify row_number() over (partition by r.run_at, x.product_id order by x.extracted_at desc) = 1) where unit_price > 0)
select o.run_at, o.order_id, o.order_date, o.order_status, c.customer_id, c.first_name, c.last_name,
       s.store_id, e.employee_id, i.order_item_id, i.quantity, i.unit_price,
       cast(i.quantity * i.unit_price as decimal(21,2)) line_amount, p.product_id
from o join i on i.run_at = o.run_at and i.order_id = o.order_id
left join c on c.run_at = o.run_at and c.customer_id = o.customer_id
left join s on s.run_at = o.run_at and s.store_id = o.store_id
left join e on e.run_at = o.run_at and e.employee_id = o.employee_id
left join p on p.run_at = i.run_at and p.product_id = i.product_id
