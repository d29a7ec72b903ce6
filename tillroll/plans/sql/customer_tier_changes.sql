-- Loyalty-tier changes across landed batches.
with r as (select distinct customer_id, extracted_at, lower(trim(loyalty_tier)) tier from cdc_customers),
l as (select *, lag(tier) over w old_tier, row_number() over w n from r window w as (partition by customer_id order by extracted_at))
select customer_id, extracted_at changed_at, old_tier, tier new_tier from l where n > 1 and tier is distinct from old_tier
