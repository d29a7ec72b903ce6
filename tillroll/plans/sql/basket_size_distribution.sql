-- uses: fact_orders
-- Orders per basket size.
select basket_size, count(*) orders, sum(u) units from (
  select order_id, count(*) basket_size, sum(quantity) u from fact_orders group by order_id) group by basket_size
