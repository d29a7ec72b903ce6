-- uses: stg_orders, stg_customers, stg_stores, stg_employees, stg_order_items, stg_products
-- The wide table's lines with the home store of the employee who took the order.
select oi.order_item_id, o.order_id, o.order_date, c.loyalty_tier, s.store_id, s.region, e.employee_id,
       home.store_id home_store_id, home.store_id <> s.store_id away, p.brand, oi.line_amount
from stg_orders o
join stg_order_items oi on o.order_id = oi.order_id
left join stg_customers c on o.customer_id = c.customer_id
left join stg_stores s on o.store_id = s.store_id
left join stg_employees e on o.employee_id = e.employee_id
left join stg_stores home on home.store_id = e.store_id
left join stg_products p on oi.product_id = p.product_id
