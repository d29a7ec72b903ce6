-- uses: fact_orders, dim_products
-- Each fact line with the product version valid at its order date.
select f.order_item_id, f.product_id, f.order_date, d.scd_id, d.unit_price list_price, d.product_name version_name
from fact_orders f left join dim_products d on d.product_id = f.product_id and d.valid_from <= f.order_date
  and (d.valid_to is null or f.order_date < d.valid_to)
