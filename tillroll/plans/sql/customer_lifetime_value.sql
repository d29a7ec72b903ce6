-- uses: fact_orders
-- Per-customer totals.
select customer_id, count(distinct order_id) orders, count(*) lines, sum(line_amount) revenue,
       min(order_date) first_order, max(order_date) last_order,
       cast(sum(line_amount) as double) / count(distinct order_id) avg_order_value
from fact_orders where customer_id is not null group by all
