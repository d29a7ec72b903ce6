-- uses: stg_order_items, stg_orders, stg_products
-- Item-grain wide table: every staged line with its order's status and product's category.
select oi.order_item_id, oi.order_id, o.order_status, oi.product_id, p.category as product_category, oi.line_amount
from stg_order_items oi
left join stg_orders o on oi.order_id = o.order_id
left join stg_products p on oi.product_id = p.product_id
