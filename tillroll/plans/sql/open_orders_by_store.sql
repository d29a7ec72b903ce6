-- uses: stg_orders
-- Open-order backlog per store.
select store_id, count(*) open_orders, min(order_date) oldest_order_date,
       count(*) filter (where lower(trim(order_status)) = 'pending') pending,
       count(*) filter (where lower(trim(order_status)) = 'processing') processing,
       count(*) filter (where lower(trim(order_status)) = 'on hold') on_hold
from stg_orders where lower(trim(order_status)) in ('pending', 'processing', 'on hold') group by all
