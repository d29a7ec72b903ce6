-- One change-capture run: bronze at 2026-06-29 03:00, source at the last batch, strict cursor from bronze.
with r as (
select 'stores' table_name,
  (select count(*) from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_stores where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by store_id order by extracted_at desc) = 1) y)) rows_ingested,
  (select count(*) from (select store_id from (select * from cdc_stores where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by store_id order by extracted_at desc) = 1) union select store_id from (select * from cdc_stores  qualify row_number() over (partition by store_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_stores where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by store_id order by extracted_at desc) = 1) y))) bronze_rows
union all select 'customers' table_name,
  (select count(*) from (select * from cdc_customers  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_customers where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) y)) rows_ingested,
  (select count(*) from (select customer_id from (select * from cdc_customers where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) union select customer_id from (select * from cdc_customers  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_customers where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) y))) bronze_rows
union all select 'products' table_name,
  (select count(*) from (select * from cdc_products  qualify row_number() over (partition by product_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_products where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by product_id order by extracted_at desc) = 1) y)) rows_ingested,
  (select count(*) from (select product_id from (select * from cdc_products where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by product_id order by extracted_at desc) = 1) union select product_id from (select * from cdc_products  qualify row_number() over (partition by product_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_products where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by product_id order by extracted_at desc) = 1) y))) bronze_rows
union all select 'employees' table_name,
  (select count(*) from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_employees where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) y)) rows_ingested,
  (select count(*) from (select employee_id from (select * from cdc_employees where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) union select employee_id from (select * from cdc_employees  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_employees where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) y))) bronze_rows
union all select 'orders' table_name,
  (select count(*) from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_orders where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by order_id order by extracted_at desc) = 1) y)) rows_ingested,
  (select count(*) from (select order_id from (select * from cdc_orders where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by order_id order by extracted_at desc) = 1) union select order_id from (select * from cdc_orders  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_orders where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by order_id order by extracted_at desc) = 1) y))) bronze_rows
union all select 'order_items' table_name,
  (select count(*) from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_order_items where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) y)) rows_ingested,
  (select count(*) from (select order_item_id from (select * from cdc_order_items where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) union select order_item_id from (select * from cdc_order_items  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) x where x.updated_at > (select max(updated_at) from (select * from cdc_order_items where extracted_at <= timestamp '2026-06-29 03:00:00' qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) y))) bronze_rows
)
select * from r union all select 'total', sum(rows_ingested), sum(bronze_rows) from r
