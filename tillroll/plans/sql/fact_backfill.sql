-- uses: fact_orders_incremental, fact_orders
-- The incremental fact with the second quarter of 2026 taken from the wide table.
with renewed as (from fact_orders where order_date >= timestamp '2026-04-01' and order_date < timestamp '2026-07-01')
select * from renewed
union all
select * from fact_orders_incremental
where (order_date is null or order_date < timestamp '2026-04-01' or order_date >= timestamp '2026-07-01')
  and order_item_id not in (select order_item_id from renewed)
