-- uses: stg_products
-- Rating summary per product, each review counted once.
with r as (select * from reviews where review_id is not null and product_id is not null
           qualify row_number() over (partition by review_id order by arrived_at desc, rating desc nulls last, product_id desc) = 1)
select r.product_id, p.product_name, count(*) reviews, avg(rating)::double avg_rating, count(*) filter (where rating = 5) five_star
from r left join stg_products p using (product_id) where rating between 1 and 5 group by all
