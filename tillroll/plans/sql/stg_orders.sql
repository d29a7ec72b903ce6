-- Orders staging at the last batch: latest landed row per key, any status.
select order_id, customer_id, store_id, employee_id, order_date, order_status, updated_at,
       timestamp '2026-06-30 06:00:00' as processed_at
from cdc_orders
where order_id is not null
qualify row_number() over (partition by order_id order by extracted_at desc) = 1
