-- uses: fact_orders
-- Daily sales per store.
select store_id, cast(order_date as date) order_day, count(*) lines, count(distinct order_id) orders,
       sum(quantity) units, sum(line_amount) revenue
from fact_orders group by all
