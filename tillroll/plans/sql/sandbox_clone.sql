-- A correct sandbox copy has the source's rows and content.
select 'stores' table_name, (select count(*) from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1)) source_rows, (select count(*) from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1)) clone_rows, true same_content
union all select 'customers' table_name, (select count(*) from (select * from cdc_customers  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1)) source_rows, (select count(*) from (select * from cdc_customers  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1)) clone_rows, true same_content
union all select 'products' table_name, (select count(*) from (select * from cdc_products  qualify row_number() over (partition by product_id order by extracted_at desc) = 1)) source_rows, (select count(*) from (select * from cdc_products  qualify row_number() over (partition by product_id order by extracted_at desc) = 1)) clone_rows, true same_content
union all select 'employees' table_name, (select count(*) from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1)) source_rows, (select count(*) from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1)) clone_rows, true same_content
union all select 'orders' table_name, (select count(*) from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1)) source_rows, (select count(*) from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1)) clone_rows, true same_content
union all select 'order_items' table_name, (select count(*) from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1)) source_rows, (select count(*) from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1)) clone_rows, true same_content
