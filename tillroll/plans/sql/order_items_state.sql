-- Source state of order_items at the last batch: per key, the row of the latest batch.
select * exclude (extracted_at) from cdc_order_items
qualify row_number() over (partition by order_item_id order by extracted_at desc) = 1
