-- uses: fact_orders
-- Monthly acquisition cohorts and their later activity.
with m as (select distinct customer_id, date_trunc('month', order_date)::date as "month" from fact_orders
           where customer_id is not null and order_date is not null),
f as (select customer_id, min(month) cohort from m group by 1),
s as (select cohort, count(*) cohort_size from f group by 1)
select f.cohort, cast(date_diff('month', f.cohort, m.month) as integer) months_since, count(*) active, s.cohort_size
from m join f using (customer_id) join s using (cohort) group by 1, 2, 4
