-- uses: stg_orders, stg_customers, stg_stores, stg_employees, stg_order_items, stg_products
-- The fact of a release: only lines whose order, customer and product pass every rule.
with released_customers as (select * from stg_customers where email is not null),
released_employees as (select * from stg_employees where store_id is null or store_id in (select store_id from stg_stores))
select i.order_item_id, o.order_id, o.order_date, o.order_status, c.customer_id, s.store_id, e.employee_id, p.product_id,
       i.quantity, i.unit_price, i.line_amount, i.line_amount as total_amount, timestamp '2026-06-30 06:00:00' as processed_at
from stg_order_items i
join stg_orders o on i.order_id = o.order_id
join released_customers c on o.customer_id = c.customer_id
join stg_products p on i.product_id = p.product_id
left join stg_stores s on o.store_id = s.store_id
left join released_employees e on o.employee_id = e.employee_id
