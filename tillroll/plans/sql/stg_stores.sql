-- Stores staging at the last batch: latest landed row per key, keyed rows only.
select store_id, store_name, city, state, region, store_type, opened_date, updated_at,
       timestamp '2026-06-30 06:00:00' as processed_at
from cdc_stores
where store_id is not null
qualify row_number() over (partition by store_id order by extracted_at desc) = 1
