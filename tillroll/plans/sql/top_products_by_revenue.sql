-- uses: obt
-- Top ten products by revenue in each normalised category.
with g as (select lower(trim(product_category)) category, product_id, sum(line_amount) revenue, sum(quantity) units
           from obt where product_id is not null group by 1, 2)
select * from (select *, cast(row_number() over (partition by category order by revenue desc, product_id) as integer) as rank from g)
where rank <= 10
