-- Observed order-status transitions.
with r as (select distinct order_id, extracted_at, lower(trim(order_status)) s from cdc_orders),
l as (select *, lag(s) over w prev, row_number() over w n from r window w as (partition by order_id order by extracted_at))
select prev from_status, s to_status, count(*) transitions from l where n = 1 or s is distinct from prev group by all
