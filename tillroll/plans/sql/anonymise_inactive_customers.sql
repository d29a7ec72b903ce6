-- uses: scd2_snapshot, customers_state, orders_state
-- The full customer history, without names, email and phone of customers inactive since the end of June 2025.
with seen as (
  select customer_id from orders_state where updated_at >= timestamp '2025-06-30 03:00:00'
  union select customer_id from reviews where arrived_at >= timestamp '2025-06-30 03:00:00'),
inactive as (
  select customer_id from customers_state c where updated_at < timestamp '2025-06-30 03:00:00'
  and not exists (select 1 from seen where seen.customer_id = c.customer_id))
select h.* replace (
  case when i.customer_id is null then first_name end as first_name, case when i.customer_id is null then last_name end as last_name,
  case when i.customer_id is null then email end as email, case when i.customer_id is null then phone end as phone)
from scd2_snapshot h left join inactive i on h.customer_id = i.customer_id
