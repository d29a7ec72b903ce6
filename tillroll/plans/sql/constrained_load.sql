-- Rows of the current source state that break a declared key or reference.
select 'stores' table_name, store_id row_key, 'store_id' column_name, 'not_null' violation from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1) where store_id is null
union all select 'stores', store_id, 'updated_at', 'not_null' from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1) where updated_at is null
union all select 'stores', store_id, 'store_id', 'primary_key' from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1) where store_id is not null group by store_id having count(*) > 1
union all select 'customers' table_name, customer_id row_key, 'customer_id' column_name, 'not_null' violation from (select * from cdc_customers  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) where customer_id is null
union all select 'customers', customer_id, 'updated_at', 'not_null' from (select * from cdc_customers  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) where updated_at is null
union all select 'customers', customer_id, 'customer_id', 'primary_key' from (select * from cdc_customers  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) where customer_id is not null group by customer_id having count(*) > 1
union all select 'products' table_name, product_id row_key, 'product_id' column_name, 'not_null' violation from (select * from cdc_products  qualify row_number() over (partition by product_id order by extracted_at desc) = 1) where product_id is null
union all select 'products', product_id, 'updated_at', 'not_null' from (select * from cdc_products  qualify row_number() over (partition by product_id order by extracted_at desc) = 1) where updated_at is null
union all select 'products', product_id, 'product_id', 'primary_key' from (select * from cdc_products  qualify row_number() over (partition by product_id order by extracted_at desc) = 1) where product_id is not null group by product_id having count(*) > 1
union all select 'employees' table_name, employee_id row_key, 'employee_id' column_name, 'not_null' violation from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) where employee_id is null
union all select 'employees', employee_id, 'updated_at', 'not_null' from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) where updated_at is null
union all select 'employees', employee_id, 'employee_id', 'primary_key' from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) where employee_id is not null group by employee_id having count(*) > 1
union all select 'employees', employee_id, 'store_id', 'foreign_key' from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) x where store_id is not null and store_id not in (select store_id from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1) where store_id is not null)
union all select 'orders' table_name, order_id row_key, 'order_id' column_name, 'not_null' violation from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) where order_id is null
union all select 'orders', order_id, 'updated_at', 'not_null' from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) where updated_at is null
union all select 'orders', order_id, 'order_id', 'primary_key' from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) where order_id is not null group by order_id having count(*) > 1
union all select 'orders', order_id, 'customer_id', 'foreign_key' from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) x where customer_id is not null and customer_id not in (select customer_id from (select * from cdc_customers  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) where customer_id is not null)
union all select 'orders', order_id, 'store_id', 'foreign_key' from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) x where store_id is not null and store_id not in (select store_id from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1) where store_id is not null)
union all select 'orders', order_id, 'employee_id', 'foreign_key' from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) x where employee_id is not null and employee_id not in (select employee_id from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) where employee_id is not null)
union all select 'order_items' table_name, order_item_id row_key, 'order_item_id' column_name, 'not_null' violation from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) where order_item_id is null
union all select 'order_items', order_item_id, 'updated_at', 'not_null' from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) where updated_at is null
union all select 'order_items', order_item_id, 'order_item_id', 'primary_key' from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) where order_item_id is not null group by order_item_id having count(*) > 1
union all select 'order_items', order_item_id, 'order_id', 'foreign_key' from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) x where order_id is not null and order_id not in (select order_id from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) where order_id is not null)
union all select 'order_items', order_item_id, 'product_id', 'foreign_key' from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) x where product_id is not null and product_id not in (select product_id from (select * from cdc_products  qualify row_number() over (partition by product_id order by extracted_at desc) = 1) where product_id is not null)
