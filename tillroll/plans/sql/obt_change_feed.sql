-- Lines of the wide table that differ between two refreshes.
with instants as (select unnest([timestamp '2026-05-31 03:00:00', timestamp '2026-06-30 03:00:00']) as instant),
stores as (select * from (
  select instant, x.* from instants join cdc_stores x on extracted_at <= instant where store_id is not null
  qualify row_number() over (partition by instant, store_id order by extracted_at desc) = 1)),
customers as (select * from (
  select instant, x.* from instants join cdc_customers x on extracted_at <= instant where customer_id is not null
  qualify row_number() over (partition by instant, customer_id order by extracted_at desc) = 1)),
employees as (select * from (
  select instant, x.* from instants join cdc_employees x on extracted_at <= instant where employee_id is not null
  qualify row_number() over (partition by instant, employee_id order by extracted_at desc) = 1)),
orders as (select * from (
  select instant, x.* from instants join cdc_orders x on extracted_at <= instant where order_id is not null
  qualify row_number() over (partition by instant, order_id order by extracted_at desc) = 1)),
products as (select * from (
  select instant, x.* from instants join cdc_products x on extracted_at <= instant where product_id is not null
  qualify row_number() over (partition by instant, product_id order by extracted_at desc) = 1) where unit_price > 0),
order_items as (select * from (
  select instant, x.* from instants join cdc_order_items x on extracted_at <= instant where order_item_id is not null
  qualify row_number() over (partition by instant, order_item_id order by extracted_at desc) = 1) where quantity > 0 and unit_price > 0),
wide as (
  select o.instant, o.order_id, o.order_date, o.order_status, c.customer_id, c.first_name as customer_first_name,
         c.last_name as customer_last_name, s.store_id, s.store_name, e.employee_id, i.order_item_id, i.quantity, i.unit_price,
         cast(i.quantity * i.unit_price as decimal(21,2)) as line_amount, p.product_id, p.product_name, p.category as product_category
  from orders o
  join order_items i on i.order_id = o.order_id and i.instant = o.instant
  left join customers c on c.customer_id = o.customer_id and c.instant = o.instant
  left join stores s on s.store_id = o.store_id and s.instant = o.instant
  left join employees e on e.employee_id = o.employee_id and e.instant = o.instant
  left join products p on p.product_id = i.product_id and p.instant = o.instant),
a as (from wide where instant = timestamp '2026-05-31 03:00:00'),
b as (from wide where instant = timestamp '2026-06-30 03:00:00'),
compared as (
  select coalesce(b.order_item_id, a.order_item_id) as order_item_id,
  case when a.order_item_id is null then 'insert' when b.order_item_id is null then 'delete' else 'update' end as change,
  list_filter([
    case when a.customer_first_name is distinct from b.customer_first_name then 'customer_first_name' end,
    case when a.customer_id is distinct from b.customer_id then 'customer_id' end,
    case when a.customer_last_name is distinct from b.customer_last_name then 'customer_last_name' end,
    case when a.employee_id is distinct from b.employee_id then 'employee_id' end,
    case when a.line_amount is distinct from b.line_amount then 'line_amount' end,
    case when a.order_date is distinct from b.order_date then 'order_date' end,
    case when a.order_id is distinct from b.order_id then 'order_id' end,
    case when a.order_status is distinct from b.order_status then 'order_status' end,
    case when a.product_category is distinct from b.product_category then 'product_category' end,
    case when a.product_id is distinct from b.product_id then 'product_id' end,
    case when a.product_name is distinct from b.product_name then 'product_name' end,
    case when a.quantity is distinct from b.quantity then 'quantity' end,
    case when a.store_id is distinct from b.store_id then 'store_id' end,
    case when a.store_name is distinct from b.store_name then 'store_name' end,
    case when a.unit_price is distinct from b.unit_price then 'unit_price' end], lambda x: x is not null) as differing,
  case when b.order_item_id is null then a.order_id else b.order_id end as order_id,
  case when b.order_item_id is null then a.order_date else b.order_date end as order_date,
  case when b.order_item_id is null then a.order_status else b.order_status end as order_status,
  case when b.order_item_id is null then a.customer_id else b.customer_id end as customer_id,
  case when b.order_item_id is null then a.customer_first_name else b.customer_first_name end as customer_first_name,
  case when b.order_item_id is null then a.customer_last_name else b.customer_last_name end as customer_last_name,
  case when b.order_item_id is null then a.store_id else b.store_id end as store_id,
  case when b.order_item_id is null then a.store_name else b.store_name end as store_name,
  case when b.order_item_id is null then a.employee_id else b.employee_id end as employee_id,
  case when b.order_item_id is null then a.quantity else b.quantity end as quantity,
  case when b.order_item_id is null then a.unit_price else b.unit_price end as unit_price,
  case when b.order_item_id is null then a.line_amount else b.line_amount end as line_amount,
  case when b.order_item_id is null then a.product_id else b.product_id end as product_id,
  case when b.order_item_id is null then a.product_name else b.product_name end as product_name,
  case when b.order_item_id is null then a.product_category else b.product_category end as product_category
  from a full join b on a.order_item_id = b.order_item_id)
select * exclude (differing), case when change = 'update' then differing end as changed_columns
from compared where len(differing) > 0
