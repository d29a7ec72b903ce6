-- Products staging: latest landed row per key, kept only when its price is positive.
select * from (
  select product_id, product_name, category, sub_category, brand, unit_price, is_active, updated_at,
         timestamp '2026-06-30 06:00:00' as processed_at
  from cdc_products
  where product_id is not null
  qualify row_number() over (partition by product_id order by extracted_at desc) = 1
) where unit_price > 0
