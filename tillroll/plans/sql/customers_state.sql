-- Source state of customers at the last batch: per key, the row of the latest batch.
select * exclude (extracted_at) from cdc_customers
qualify row_number() over (partition by customer_id order by extracted_at desc) = 1
