-- Order-line staging: latest landed row per key, kept when quantity and price are positive.
select * from (
  select order_item_id, order_id, product_id, quantity, unit_price,
         cast(quantity * unit_price as decimal(21,2)) as line_amount, updated_at,
         timestamp '2026-06-30 06:00:00' as processed_at
  from cdc_order_items
  where order_item_id is not null
  qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1
) where quantity > 0 and unit_price > 0
