-- Change-time history of staged customers over every run: a version when updated_at exceeds all earlier staged rows of the key.
with r as (select distinct customer_id, first_name,last_name,email,phone,signup_date,loyalty_tier,updated_at, extracted_at from cdc_customers where customer_id is not null and coalesce(true, false)),
o as (select *, max(updated_at) over (partition by customer_id order by extracted_at rows between unbounded preceding and 1 preceding) prior from r)
select customer_id, first_name,last_name,email,phone,signup_date,loyalty_tier,updated_at, md5(cast(customer_id as varchar) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S') ||
         rtrim(rtrim(strftime(updated_at, '.%f'), '0'), '.')) scd_id,
       updated_at scd_updated_at, updated_at valid_from,
       lead(updated_at) over (partition by customer_id order by updated_at) valid_to
from o where prior is null or updated_at > prior
