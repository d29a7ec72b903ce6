-- uses: stg_orders, stg_customers
-- Staged orders whose customer is not staged.
select order_id, customer_id from stg_orders o
where customer_id is not null and not exists (select 1 from stg_customers c where c.customer_id = o.customer_id)
