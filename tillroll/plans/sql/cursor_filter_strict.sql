-- uses: order_items_state
-- Source order lines strictly after the mark of the target state at 2026-06-01 03:00.
select order_item_id, order_id, product_id, quantity, unit_price, updated_at from order_items_state
where updated_at > (select coalesce(max(updated_at), timestamp '1900-01-01') from (
  select * from cdc_order_items where extracted_at <= timestamp '2026-06-01 03:00:00'
  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1))
