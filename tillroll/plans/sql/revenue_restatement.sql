-- Monthly revenue per store at the month's close and now, with the causes of the difference.
with instants as (select unnest(generate_series(timestamp '2025-02-01 03:00:00', timestamp '2026-06-01 03:00:00', interval 1 month)) as instant union all select timestamp '2026-06-30 03:00:00'),
stores as (select * from (
  select instant, x.* from instants join cdc_stores x on extracted_at <= instant where store_id is not null
  qualify row_number() over (partition by instant, store_id order by extracted_at desc) = 1)),
orders as (select * from (
  select instant, x.* from instants join cdc_orders x on extracted_at <= instant where order_id is not null
  qualify row_number() over (partition by instant, order_id order by extracted_at desc) = 1)),
order_items as (select * from (
  select instant, x.* from instants join cdc_order_items x on extracted_at <= instant where order_item_id is not null
  qualify row_number() over (partition by instant, order_item_id order by extracted_at desc) = 1) where quantity > 0 and unit_price > 0),
lines as (
  select o.instant, cast(date_trunc('month', o.order_date) as date) as month, s.store_id, i.order_item_id,
         cast(i.quantity * i.unit_price as decimal(21,2)) as amount
  from orders o join order_items i on i.order_id = o.order_id and i.instant = o.instant
  left join stores s on s.store_id = o.store_id and s.instant = o.instant
  where o.order_date >= timestamp '2025-01-01' and o.order_date < timestamp '2026-06-01'),
a as (from lines where instant = month + interval 1 month + interval 3 hours),
b as (from lines where instant = timestamp '2026-06-30 03:00:00'),
compared as (
  select coalesce(a.month, b.month) as month, coalesce(a.store_id, b.store_id) as store_id, a.amount as reported, b.amount as present
  from a full join b on a.order_item_id = b.order_item_id and a.month = b.month and a.store_id is not distinct from b.store_id)
select month, store_id, coalesce(sum(reported), 0) as reported_revenue,
       coalesce(sum(present) filter (where reported is null), 0) as added,
       coalesce(sum(reported) filter (where present is null), 0) as removed,
       coalesce(sum(present - reported), 0) as corrected, coalesce(sum(present), 0) as current_revenue
from compared group by month, store_id
