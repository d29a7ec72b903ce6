-- uses: stg_customers
-- Staged customers without an email.
select customer_id, updated_at from stg_customers where email is null
