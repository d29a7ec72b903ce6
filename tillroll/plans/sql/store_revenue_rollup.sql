-- uses: fact_orders, stg_stores
-- Revenue rolled up from store to state to region to the chain.
with f as (select f.store_id, lower(trim(s.region)) region, s.state, f.line_amount
           from fact_orders f left join stg_stores s on f.store_id = s.store_id)
select 0 level, region, state, store_id, count(*) lines, sum(line_amount) revenue from f group by region, state, store_id
union all select 1, region, state, null, count(*), sum(line_amount) from f group by region, state
union all select 2, region, null, null, count(*), sum(line_amount) from f group by region
union all select 3, null, null, null, count(*), sum(line_amount) from f
