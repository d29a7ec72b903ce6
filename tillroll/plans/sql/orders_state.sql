-- Source state of orders at the last batch: per key, the row of the latest batch.
select * exclude (extracted_at) from cdc_orders
qualify row_number() over (partition by order_id order by extracted_at desc) = 1
