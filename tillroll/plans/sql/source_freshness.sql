-- uses: stores_state, customers_state, products_state, employees_state, orders_state, order_items_state
-- Age of each source's newest row at 2026-06-30 06:00 and its freshness status.
with n as (
  select 'stores' table_name, max(updated_at) newest from stores_state
  union all select 'customers', max(updated_at) from customers_state
  union all select 'products', max(updated_at) from products_state
  union all select 'employees', max(updated_at) from employees_state
  union all select 'orders', max(updated_at) from orders_state
  union all select 'order_items', max(updated_at) from order_items_state
  union all select 'reviews', max(arrived_at) from reviews
), a as (select table_name, newest, (epoch_us(timestamp '2026-06-30 06:00:00') - epoch_us(newest)) // 1000000 as age_seconds from n)
select table_name, newest, age_seconds,
       case when newest is null then 'error' when age_seconds <= 86400 then 'pass'
            when age_seconds <= 172800 then 'warn' else 'error' end as status
from a
