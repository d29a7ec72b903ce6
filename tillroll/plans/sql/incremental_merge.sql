-- uses: customers_state
-- Customers target after a full build at 2026-01-01 03:00 and one strict-cursor merge at the last batch.
with first as (
  select * exclude (extracted_at) from cdc_customers where extracted_at <= timestamp '2026-01-01 03:00:00'
  qualify row_number() over (partition by customer_id order by extracted_at desc) = 1),
taken as (select * from customers_state where updated_at > (select max(updated_at) from first))
select customer_id, first_name, last_name, email, phone, signup_date, loyalty_tier, updated_at from taken
union all
select customer_id, first_name, last_name, email, phone, signup_date, loyalty_tier, updated_at from first
where customer_id not in (select customer_id from taken)
