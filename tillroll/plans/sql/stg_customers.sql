-- Customers staging at the last batch: latest landed row per key, keyed rows only.
select customer_id, first_name, last_name, email, phone, signup_date, loyalty_tier, updated_at,
       timestamp '2026-06-30 06:00:00' as processed_at
from cdc_customers
where customer_id is not null
qualify row_number() over (partition by customer_id order by extracted_at desc) = 1
