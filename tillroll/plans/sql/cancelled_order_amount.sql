-- uses: fact_orders
-- Amount carried by cancelled orders per store.
select * from (
  select store_id,
         count(distinct case when lower(trim(order_status)) = 'cancelled' then order_id end) cancelled_orders,
         count(*) filter (where lower(trim(order_status)) = 'cancelled') cancelled_lines,
         sum(line_amount) filter (where lower(trim(order_status)) = 'cancelled') cancelled_amount,
         cast(sum(line_amount) filter (where lower(trim(order_status)) = 'cancelled') as double) / cast(sum(line_amount) as double) cancelled_share
  from fact_orders group by all)
where cancelled_lines > 0
