-- uses: fact_orders
-- Employees ranked by revenue within each store.
with g as (select store_id, employee_id, count(distinct order_id) orders, sum(line_amount) revenue
           from fact_orders where store_id is not null and employee_id is not null group by 1, 2)
select *, cast(rank() over (partition by store_id order by revenue desc) as integer) sales_rank from g
