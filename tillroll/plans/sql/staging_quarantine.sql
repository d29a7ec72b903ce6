-- uses: products_state, order_items_state
-- Bronze products and order lines that staging drops, with the first failing rule.
select 'products' table_name, product_id row_key,
       case when product_id is null then 'null_key' else 'price_not_positive' end reason, updated_at
from products_state where product_id is null or coalesce(unit_price > 0, false) = false
union all
select 'order_items', order_item_id,
       case when order_item_id is null then 'null_key'
            when coalesce(quantity > 0, false) = false then 'quantity_not_positive'
            else 'price_not_positive' end, updated_at
from order_items_state
where order_item_id is null or coalesce(quantity > 0, false) = false or coalesce(unit_price > 0, false) = false
