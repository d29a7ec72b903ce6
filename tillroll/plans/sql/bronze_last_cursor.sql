-- Largest change time over each table's state at 2026-03-01 03:00.
with s as (
  select 'stores' t, max(updated_at) m from (select * from cdc_stores where extracted_at <= timestamp '2026-03-01 03:00:00' qualify row_number() over (partition by store_id order by extracted_at desc) = 1)
  union all select 'customers', max(updated_at) from (select * from cdc_customers where extracted_at <= timestamp '2026-03-01 03:00:00' qualify row_number() over (partition by customer_id order by extracted_at desc) = 1)
  union all select 'products', max(updated_at) from (select * from cdc_products where extracted_at <= timestamp '2026-03-01 03:00:00' qualify row_number() over (partition by product_id order by extracted_at desc) = 1)
  union all select 'employees', max(updated_at) from (select * from cdc_employees where extracted_at <= timestamp '2026-03-01 03:00:00' qualify row_number() over (partition by employee_id order by extracted_at desc) = 1)
  union all select 'orders', max(updated_at) from (select * from cdc_orders where extracted_at <= timestamp '2026-03-01 03:00:00' qualify row_number() over (partition by order_id order by extracted_at desc) = 1)
  union all select 'order_items', max(updated_at) from (select * from cdc_order_items where extracted_at <= timestamp '2026-03-01 03:00:00' qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1)
) select t as table_name, m as last_cursor from s
