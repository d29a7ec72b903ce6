-- uses: obt, fact_orders
-- The six fact checks.
select *, case when failures = 0 then 'pass' else 'fail' end as status from (
select 'fact_orders' table_name, 'order_item_id' column_name, 'unique' check_name,
       (select count(*) from (select order_item_id from fact_orders where order_item_id is not null group by 1 having count(*) > 1)) failures
union all select 'fact_orders', 'order_item_id', 'not_null', (select count(*) from fact_orders where order_item_id is null)
union all select 'fact_orders', 'order_id', 'not_null', (select count(*) from fact_orders where order_id is null)
union all select 'fact_orders', 'customer_id', 'relationships', (select count(*) from fact_orders f where customer_id is not null and not exists (select 1 from obt where obt.customer_id = f.customer_id))
union all select 'fact_orders', 'quantity', 'range', (select count(*) from fact_orders where quantity <= 0)
union all select 'fact_orders', 'line_amount', 'range', (select count(*) from fact_orders where line_amount <= 0)
)
