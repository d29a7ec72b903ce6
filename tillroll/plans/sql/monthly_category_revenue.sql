-- uses: fact_orders, obt
-- Monthly revenue per normalised category with the month share.
with g as (
  select date_trunc('month', f.order_date)::date as month, lower(trim(o.product_category)) as category,
         count(*) lines, sum(f.quantity) units, sum(f.line_amount) revenue
  from fact_orders f join obt o using (order_item_id) group by all)
select *, cast(revenue as double) / sum(cast(revenue as double)) over (partition by month) as share from g
