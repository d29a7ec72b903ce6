-- uses: obt, stg_products
-- One current row per review, with its product and the reviewer's first purchase of it.
with r as (select * from reviews where review_id is not null
           qualify row_number() over (partition by review_id order by arrived_at desc, rating desc nulls last, product_id desc nulls last,
               customer_id desc nulls last, review_date desc nulls last, review_text desc nulls last) = 1),
b as (select customer_id, product_id, min(order_date) purchased_at from obt group by all)
select review_id, r.product_id, product_name, r.customer_id, case when rating between 1 and 5 then rating end rating, review_date,
       review_text, purchased_at, coalesce(purchased_at::date <= review_date, false) verified
from r left join stg_products p on p.product_id = r.product_id
left join b on b.customer_id = r.customer_id and b.product_id = r.product_id
