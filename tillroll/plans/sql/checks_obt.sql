-- uses: obt
-- The five wide-table checks.
select *, case when failures = 0 then 'pass' else 'fail' end as status from (
select 'obt' table_name, 'order_item_id' column_name, 'unique' check_name,
       (select count(*) from (select order_item_id from obt where order_item_id is not null group by 1 having count(*) > 1)) failures
union all select 'obt', 'order_id', 'not_null', (select count(*) from obt where order_id is null)
union all select 'obt', 'customer_id', 'not_null', (select count(*) from obt where customer_id is null)
union all select 'obt', 'order_item_id', 'not_null', (select count(*) from obt where order_item_id is null)
union all select 'obt', 'product_id', 'not_null', (select count(*) from obt where product_id is null)
)
