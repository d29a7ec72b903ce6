-- Repeated landing per change-capture table.
with s as (
  select 'stores' t, count(*) l, (select count(*) from (select distinct * from cdc_stores)) d, count(distinct store_id) k, count(distinct extracted_at) b from cdc_stores
  union all select 'customers', count(*), (select count(*) from (select distinct * from cdc_customers)), count(distinct customer_id), count(distinct extracted_at) from cdc_customers
  union all select 'products', count(*), (select count(*) from (select distinct * from cdc_products)), count(distinct product_id), count(distinct extracted_at) from cdc_products
  union all select 'employees', count(*), (select count(*) from (select distinct * from cdc_employees)), count(distinct employee_id), count(distinct extracted_at) from cdc_employees
  union all select 'orders', count(*), (select count(*) from (select distinct * from cdc_orders)), count(distinct order_id), count(distinct extracted_at) from cdc_orders
  union all select 'order_items', count(*), (select count(*) from (select distinct * from cdc_order_items)), count(distinct order_item_id), count(distinct extracted_at) from cdc_order_items
) select t as table_name, l as landed_rows, d as distinct_rows, l - d as duplicate_rows, k as distinct_keys, b as batches from s
