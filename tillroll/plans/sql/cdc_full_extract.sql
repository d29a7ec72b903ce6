-- uses: order_items_state
-- Whole order-items source state at the last batch.
select order_item_id, order_id, product_id, quantity, unit_price, updated_at from order_items_state
