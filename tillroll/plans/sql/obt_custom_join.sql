-- uses: stg_order_items, stg_orders
-- Staged lines whose order is not staged.
select oi.order_item_id, oi.order_id, oi.product_id, oi.line_amount
from stg_order_items oi
where not exists (select 1 from stg_orders o where o.order_id = oi.order_id)
