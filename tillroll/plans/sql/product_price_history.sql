-- uses: dim_products
-- Price history per product.
with v as (select *, lag(unit_price) over (partition by product_id order by valid_from) prev,
                  row_number() over (partition by product_id order by valid_from) n from dim_products)
select product_id, count(*) versions, count(*) filter (where n > 1 and unit_price is distinct from prev) price_changes,
       min(unit_price) min_price, max(unit_price) max_price, max(unit_price) filter (where valid_to is null) current_price
from v group by 1
