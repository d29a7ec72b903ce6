-- uses: fact_orders
-- Product pairs bought together in at least ten orders, with lift.
with b as (select distinct order_id, product_id from fact_orders where product_id is not null),
n as (select count(distinct order_id) n from b),
c as (select product_id, count(*) k from b group by 1),
p as (select x.product_id a, y.product_id b, count(*) together from b x join b y on x.order_id = y.order_id and x.product_id < y.product_id group by 1, 2 having count(*) >= 10)
select p.a product_a, p.b product_b, together, together * (select n from n) / (ca.k * cb.k)::double lift
from p join c ca on ca.product_id = p.a join c cb on cb.product_id = p.b
