-- Employees staging at the last batch: latest landed row per key, keyed rows only.
select employee_id, first_name, last_name, store_id, role, hire_date, is_active, updated_at,
       timestamp '2026-06-30 06:00:00' as processed_at
from cdc_employees
where employee_id is not null
qualify row_number() over (partition by employee_id order by extracted_at desc) = 1
