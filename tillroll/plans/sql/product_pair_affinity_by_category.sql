-- uses: obt
-- Product pairs of one normalised category bought together, with support and lift within the category.
with b as (select distinct coalesce(lower(trim(product_category)), '(none)') category, order_id, product_id from obt where product_id is not null),
n as (select category, count(distinct order_id) n from b group by 1),
k as (select category, product_id, count(*) k from b group by 1, 2),
p as (select x.category, x.product_id a, y.product_id b, count(*) together
      from b x join b y on x.order_id = y.order_id and x.category = y.category and x.product_id < y.product_id group by 1, 2, 3)
select nullif(p.category, '(none)') category, a product_a, b product_b, together, together / n.n::double support,
       together * n.n / (ka.k * kb.k)::double lift
from p join n using (category) join k ka on ka.category = p.category and ka.product_id = p.a
join k kb on kb.category = p.category and kb.product_id = p.b
