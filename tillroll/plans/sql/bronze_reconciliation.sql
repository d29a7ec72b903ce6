-- uses: stores_state, customers_state, products_state, employees_state, orders_state, order_items_state, stg_stores, stg_customers, stg_products, stg_employees, stg_orders, stg_order_items
-- Landing, bronze and staging counts per table, with stale bronze rows.
select 'stores' table_name, (select count(*) from cdc_stores) landed_rows, (select count(*) from stores_state) bronze_rows, (select count(*) from stg_stores) staged_rows,
       (select count(*) from stores_state) - (select count(*) from stg_stores) dropped_rows,
       (select count(*) from stores_state s where updated_at < (select max(updated_at) from cdc_stores c where c.store_id = s.store_id)) stale_rows
union all select 'customers', (select count(*) from cdc_customers), (select count(*) from customers_state), (select count(*) from stg_customers),
       (select count(*) from customers_state) - (select count(*) from stg_customers),
       (select count(*) from customers_state s where updated_at < (select max(updated_at) from cdc_customers c where c.customer_id = s.customer_id))
union all select 'products', (select count(*) from cdc_products), (select count(*) from products_state), (select count(*) from stg_products),
       (select count(*) from products_state) - (select count(*) from stg_products),
       (select count(*) from products_state s where updated_at < (select max(updated_at) from cdc_products c where c.product_id = s.product_id))
union all select 'employees', (select count(*) from cdc_employees), (select count(*) from employees_state), (select count(*) from stg_employees),
       (select count(*) from employees_state) - (select count(*) from stg_employees),
       (select count(*) from employees_state s where updated_at < (select max(updated_at) from cdc_employees c where c.employee_id = s.employee_id))
union all select 'orders', (select count(*) from cdc_orders), (select count(*) from orders_state), (select count(*) from stg_orders),
       (select count(*) from orders_state) - (select count(*) from stg_orders),
       (select count(*) from orders_state s where updated_at < (select max(updated_at) from cdc_orders c where c.order_id = s.order_id))
union all select 'order_items', (select count(*) from cdc_order_items), (select count(*) from order_items_state), (select count(*) from stg_order_items),
       (select count(*) from order_items_state) - (select count(*) from stg_order_items),
       (select count(*) from order_items_state s where updated_at < (select max(updated_at) from cdc_order_items c where c.order_item_id = s.order_item_id))
