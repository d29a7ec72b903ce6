-- Source state of employees at the last batch: per key, the row of the latest batch.
select * exclude (extracted_at) from cdc_employees
qualify row_number() over (partition by employee_id order by extracted_at desc) = 1
