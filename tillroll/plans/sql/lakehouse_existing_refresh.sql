-- What a refresh at the end of June writes to each table of a lake built a month before.
with
stores_1 as (
  select * exclude (extracted_at) from cdc_stores where extracted_at <= timestamp '2026-05-31 03:00:00'
  qualify row_number() over (partition by store_id order by extracted_at desc) = 1),
stores_new as (
  select * from (
  select * exclude (extracted_at) from cdc_stores where extracted_at <= timestamp '2026-06-30 03:00:00'
  qualify row_number() over (partition by store_id order by extracted_at desc) = 1) where updated_at > (select max(updated_at) from stores_1)),
stores_2 as (from stores_new union all from stores_1 where store_id not in (select store_id from stores_new)),
staged_stores_1 as (from stores_1 where store_id is not null),
staged_stores_new as (from stores_2 where store_id is not null and updated_at > (select max(updated_at) from staged_stores_1)),
staged_stores_2 as (from staged_stores_new union all from staged_stores_1 where store_id not in (select store_id from staged_stores_new)),
customers_1 as (
  select * exclude (extracted_at) from cdc_customers where extracted_at <= timestamp '2026-05-31 03:00:00'
  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1),
customers_new as (
  select * from (
  select * exclude (extracted_at) from cdc_customers where extracted_at <= timestamp '2026-06-30 03:00:00'
  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1) where updated_at > (select max(updated_at) from customers_1)),
customers_2 as (from customers_new union all from customers_1 where customer_id not in (select customer_id from customers_new)),
staged_customers_1 as (from customers_1 where customer_id is not null),
staged_customers_new as (from customers_2 where customer_id is not null and updated_at > (select max(updated_at) from staged_customers_1)),
staged_customers_2 as (from staged_customers_new union all from staged_customers_1 where customer_id not in (select customer_id from staged_customers_new)),
products_1 as (
  select * exclude (extracted_at) from cdc_products where extracted_at <= timestamp '2026-05-31 03:00:00'
  qualify row_number() over (partition by product_id order by extracted_at desc) = 1),
products_new as (
  select * from (
  select * exclude (extracted_at) from cdc_products where extracted_at <= timestamp '2026-06-30 03:00:00'
  qualify row_number() over (partition by product_id order by extracted_at desc) = 1) where updated_at > (select max(updated_at) from products_1)),
products_2 as (from products_new union all from products_1 where product_id not in (select product_id from products_new)),
staged_products_1 as (from products_1 where unit_price > 0),
staged_products_new as (from products_2 where unit_price > 0 and updated_at > (select max(updated_at) from staged_products_1)),
staged_products_2 as (from staged_products_new union all from staged_products_1 where product_id not in (select product_id from staged_products_new)),
employees_1 as (
  select * exclude (extracted_at) from cdc_employees where extracted_at <= timestamp '2026-05-31 03:00:00'
  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1),
employees_new as (
  select * from (
  select * exclude (extracted_at) from cdc_employees where extracted_at <= timestamp '2026-06-30 03:00:00'
  qualify row_number() over (partition by employee_id order by extracted_at desc) = 1) where updated_at > (select max(updated_at) from employees_1)),
employees_2 as (from employees_new union all from employees_1 where employee_id not in (select employee_id from employees_new)),
staged_employees_1 as (from employees_1 where employee_id is not null),
staged_employees_new as (from employees_2 where employee_id is not null and updated_at > (select max(updated_at) from staged_employees_1)),
staged_employees_2 as (from staged_employees_new union all from staged_employees_1 where employee_id not in (select employee_id from staged_employees_new)),
orders_1 as (
  select * exclude (extracted_at) from cdc_orders where extracted_at <= timestamp '2026-05-31 03:00:00'
  qualify row_number() over (partition by order_id order by extracted_at desc) = 1),
orders_new as (
  select * from (
  select * exclude (extracted_at) from cdc_orders where extracted_at <= timestamp '2026-06-30 03:00:00'
  qualify row_number() over (partition by order_id order by extracted_at desc) = 1) where updated_at > (select max(updated_at) from orders_1)),
orders_2 as (from orders_new union all from orders_1 where order_id not in (select order_id from orders_new)),
staged_orders_1 as (from orders_1 where order_id is not null),
staged_orders_new as (from orders_2 where order_id is not null and updated_at > (select max(updated_at) from staged_orders_1)),
staged_orders_2 as (from staged_orders_new union all from staged_orders_1 where order_id not in (select order_id from staged_orders_new)),
order_items_1 as (
  select * exclude (extracted_at) from cdc_order_items where extracted_at <= timestamp '2026-05-31 03:00:00'
  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1),
order_items_new as (
  select * from (
  select * exclude (extracted_at) from cdc_order_items where extracted_at <= timestamp '2026-06-30 03:00:00'
  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1) where updated_at > (select max(updated_at) from order_items_1)),
order_items_2 as (from order_items_new union all from order_items_1 where order_item_id not in (select order_item_id from order_items_new)),
staged_order_items_1 as (from order_items_1 where quantity > 0 and unit_price > 0),
staged_order_items_new as (from order_items_2 where quantity > 0 and unit_price > 0 and updated_at > (select max(updated_at) from staged_order_items_1)),
staged_order_items_2 as (from staged_order_items_new union all from staged_order_items_1 where order_item_id not in (select order_item_id from staged_order_items_new)),
obt_1 as (
  select order_item_id, o.order_id, o.order_date, c.customer_id from staged_orders_1 o join staged_order_items_1 using (order_id)
  left join staged_customers_1 c using (customer_id)),
obt_2 as (
  select order_item_id, o.order_id, o.order_date, c.customer_id from staged_orders_2 o join staged_order_items_2 using (order_id)
  left join staged_customers_2 c using (customer_id)),
fact_new as (from obt_2 where order_date >= (select coalesce(max(order_date), timestamp '1900-01-01') from obt_1))
select 'stores' table_name, (select count(*) from stores_1) rows_before, (select count(*) from stores_2) rows_after, (select count(*) from stores_new) rows_written
union all
select 'stg_stores' table_name, (select count(*) from staged_stores_1) rows_before, (select count(*) from staged_stores_2) rows_after, (select count(*) from staged_stores_new) rows_written
union all
select 'customers' table_name, (select count(*) from customers_1) rows_before, (select count(*) from customers_2) rows_after, (select count(*) from customers_new) rows_written
union all
select 'stg_customers' table_name, (select count(*) from staged_customers_1) rows_before, (select count(*) from staged_customers_2) rows_after, (select count(*) from staged_customers_new) rows_written
union all
select 'products' table_name, (select count(*) from products_1) rows_before, (select count(*) from products_2) rows_after, (select count(*) from products_new) rows_written
union all
select 'stg_products' table_name, (select count(*) from staged_products_1) rows_before, (select count(*) from staged_products_2) rows_after, (select count(*) from staged_products_new) rows_written
union all
select 'employees' table_name, (select count(*) from employees_1) rows_before, (select count(*) from employees_2) rows_after, (select count(*) from employees_new) rows_written
union all
select 'stg_employees' table_name, (select count(*) from staged_employees_1) rows_before, (select count(*) from staged_employees_2) rows_after, (select count(*) from staged_employees_new) rows_written
union all
select 'orders' table_name, (select count(*) from orders_1) rows_before, (select count(*) from orders_2) rows_after, (select count(*) from orders_new) rows_written
union all
select 'stg_orders' table_name, (select count(*) from staged_orders_1) rows_before, (select count(*) from staged_orders_2) rows_after, (select count(*) from staged_orders_new) rows_written
union all
select 'order_items' table_name, (select count(*) from order_items_1) rows_before, (select count(*) from order_items_2) rows_after, (select count(*) from order_items_new) rows_written
union all
select 'stg_order_items' table_name, (select count(*) from staged_order_items_1) rows_before, (select count(*) from staged_order_items_2) rows_after, (select count(*) from staged_order_items_new) rows_written
union all
select 'obt', (select count(*) from obt_1), (select count(*) from obt_2), (select count(*) from obt_2)
union all
select 'dim_stores', old, old + more, more from (select (select count(*) from staged_stores_1) old, (
  select count(*) from staged_stores_2 b left join staged_stores_1 a using (store_id) where a.updated_at is null or b.updated_at > a.updated_at) more)
union all
select 'dim_products', old, old + more, more from (select (select count(*) from staged_products_1) old, (
  select count(*) from staged_products_2 b left join staged_products_1 a using (product_id) where a.updated_at is null or b.updated_at > a.updated_at) more)
union all
select 'dim_employees', old, old + more, more from (select (select count(*) from staged_employees_1) old, (
  select count(*) from staged_employees_2 b left join staged_employees_1 a using (employee_id) where a.updated_at is null or b.updated_at > a.updated_at) more)
union all
select 'dim_customers', old, old + more, more from (
  select (select count(distinct customer_id) from obt_1) old, (select count(distinct customer_id) from obt_2) more)
union all
select 'dim_orders', old, old + more, more from (
  select (select count(distinct order_id) from obt_1) old, (select count(distinct order_id) from obt_2) more)
union all
select 'fact_orders', (select count(*) from obt_1), (select count(*) from (select order_item_id from obt_1 union select order_item_id from fact_new)),
  (select count(*) from fact_new)
