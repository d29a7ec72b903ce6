-- uses: order_items_state
-- Bronze order lines with a quantity not above zero.
select order_item_id, quantity from order_items_state where quantity <= 0
