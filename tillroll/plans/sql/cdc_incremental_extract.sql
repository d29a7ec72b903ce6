-- uses: order_items_state
-- Order-items source rows changed strictly after 2026-06-01.
select order_item_id, order_id, product_id, quantity, unit_price, updated_at from order_items_state
where updated_at > timestamp '2026-06-01 00:00:00'
