-- Source state of stores at the last batch: per key, the row of the latest batch.
select * exclude (extracted_at) from cdc_stores
qualify row_number() over (partition by store_id order by extracted_at desc) = 1
