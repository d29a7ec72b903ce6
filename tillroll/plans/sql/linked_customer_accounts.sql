-- Accounts grouped by shared emails and phones, followed over any number of steps.
with recursive contacts as (
  select distinct customer_id, 'email:' || lower(trim(email)) as contact from cdc_customers where trim(email) <> ''
  union
  select customer_id, 'phone:' || digits
  from (select customer_id, regexp_replace(regexp_replace(trim(phone), '^\+1', ''), '[^0-9]', '', 'g') as digits from cdc_customers)
  where digits <> ''),
links as (select distinct a.customer_id as a, b.customer_id as b from contacts a join contacts b using (contact)),
reached as (
  select customer_id, customer_id as other from cdc_customers
  union
  select r.customer_id, l.b from reached r join links l on r.other = l.a)
select customer_id, min(other) as group_id, count(*) as accounts from reached group by customer_id
