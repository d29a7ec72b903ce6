-- uses: obt
-- Distinct orders of the wide table, stamped with the run.
select distinct order_id, order_date, order_status, customer_id, store_id, employee_id,
       timestamp '2026-06-30 06:00:00' as updated_at
from obt
