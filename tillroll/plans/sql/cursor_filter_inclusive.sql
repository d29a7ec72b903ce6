-- uses: orders_state
-- Source orders at or after the latest order date of the target state at 2026-06-01 03:00.
select order_id, customer_id, store_id, employee_id, order_date, order_status, updated_at from orders_state
where order_date >= (select coalesce(max(order_date), timestamp '1900-01-01') from (
  select * from cdc_orders where extracted_at <= timestamp '2026-06-01 03:00:00'
  qualify row_number() over (partition by order_id order by extracted_at desc) = 1))
