-- Source state of products at the last batch: per key, the row of the latest batch.
select * exclude (extracted_at) from cdc_products
qualify row_number() over (partition by product_id order by extracted_at desc) = 1
