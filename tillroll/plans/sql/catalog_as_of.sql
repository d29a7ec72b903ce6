-- uses: dim_products
-- Product versions valid at 2026-01-01 00:00.
select product_id, product_name, category, unit_price, is_active, valid_from from dim_products
where valid_from <= timestamp '2026-01-01 00:00:00' and (valid_to is null or timestamp '2026-01-01 00:00:00' < valid_to)
