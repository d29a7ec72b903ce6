-- uses: obt
-- Distinct customers of the wide table, stamped with the run.
select distinct customer_id, customer_first_name as first_name, customer_last_name as last_name,
       timestamp '2026-06-30 06:00:00' as updated_at
from obt
