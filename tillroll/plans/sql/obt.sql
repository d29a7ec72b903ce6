-- uses: stg_orders, stg_customers, stg_stores, stg_employees, stg_order_items, stg_products
-- The one-big-table of order lines over the six staging relations at the last batch.
select o.order_id, o.order_date, o.order_status, c.customer_id, c.first_name as customer_first_name,
       c.last_name as customer_last_name, s.store_id, s.store_name, e.employee_id, oi.order_item_id,
       oi.quantity, oi.unit_price, oi.line_amount, p.product_id, p.product_name, p.category as product_category
from stg_orders o
left join stg_customers c on o.customer_id = c.customer_id
left join stg_stores s on o.store_id = s.store_id
left join stg_employees e on o.employee_id = e.employee_id
join stg_order_items oi on o.order_id = oi.order_id
left join stg_products p on oi.product_id = p.product_id
