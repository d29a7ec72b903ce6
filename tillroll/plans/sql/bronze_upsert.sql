-- uses: orders_state
-- Bronze orders after every batch: the source state at the last batch.
select order_id, customer_id, store_id, employee_id, order_date, order_status, updated_at from orders_state
