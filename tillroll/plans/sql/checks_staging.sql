-- uses: stg_customers, stg_stores, stg_products, stg_employees, stg_orders, stg_order_items
-- The eighteen staging checks.
select *, case when failures = 0 then 'pass' else 'fail' end as status from (
select 'stg_stores' table_name, 'store_id' column_name, 'unique' check_name, (select count(*) from (select store_id from stg_stores where store_id is not null group by 1 having count(*) > 1)) failures
union all select 'stg_stores', 'store_id', 'not_null', (select count(*) from stg_stores where store_id is null)
union all select 'stg_customers', 'customer_id', 'unique', (select count(*) from (select customer_id from stg_customers where customer_id is not null group by 1 having count(*) > 1))
union all select 'stg_customers', 'customer_id', 'not_null', (select count(*) from stg_customers where customer_id is null)
union all select 'stg_customers', 'email', 'not_null', (select count(*) from stg_customers where email is null)
union all select 'stg_products', 'product_id', 'unique', (select count(*) from (select product_id from stg_products where product_id is not null group by 1 having count(*) > 1))
union all select 'stg_products', 'product_id', 'not_null', (select count(*) from stg_products where product_id is null)
union all select 'stg_products', 'unit_price', 'range', (select count(*) from stg_products where unit_price <= 0)
union all select 'stg_employees', 'employee_id', 'unique', (select count(*) from (select employee_id from stg_employees where employee_id is not null group by 1 having count(*) > 1))
union all select 'stg_employees', 'employee_id', 'not_null', (select count(*) from stg_employees where employee_id is null)
union all select 'stg_employees', 'store_id', 'relationships', (select count(*) from stg_employees e where store_id is not null and not exists (select 1 from stg_stores s where s.store_id = e.store_id))
union all select 'stg_orders', 'order_id', 'unique', (select count(*) from (select order_id from stg_orders where order_id is not null group by 1 having count(*) > 1))
union all select 'stg_orders', 'order_id', 'not_null', (select count(*) from stg_orders where order_id is null)
union all select 'stg_orders', 'customer_id', 'relationships', (select count(*) from stg_orders o where customer_id is not null and not exists (select 1 from stg_customers c where c.customer_id = o.customer_id))
union all select 'stg_order_items', 'order_item_id', 'unique', (select count(*) from (select order_item_id from stg_order_items where order_item_id is not null group by 1 having count(*) > 1))
union all select 'stg_order_items', 'order_item_id', 'not_null', (select count(*) from stg_order_items where order_item_id is null)
union all select 'stg_order_items', 'order_id', 'relationships', (select count(*) from stg_order_items i where order_id is not null and not exists (select 1 from stg_orders o where o.order_id = i.order_id))
union all select 'stg_order_items', 'quantity', 'range', (select count(*) from stg_order_items where quantity <= 0)
)
