-- uses: orders_by_run
-- Fact after one inclusive order-date merge per run: a line's row comes from the last run that took it.
with mx as (select run_at, max(order_date) latest from orders_by_run group by 1),
runs as (select distinct run_at from orders_by_run),
mk as (select r.run_at, (select max(latest) from mx where mx.run_at < r.run_at) mark,
              r.run_at = (select min(extracted_at) from (
                select extracted_at from cdc_stores union all select extracted_at from cdc_customers
                union all select extracted_at from cdc_products union all select extracted_at from cdc_employees
                union all select extracted_at from cdc_orders union all select extracted_at from cdc_order_items)) first_run
       from runs r),
taken as (select b.* from orders_by_run b join mk using (run_at)
          where mk.first_run or b.order_date >= coalesce(mk.mark, timestamp '1900-01-01'))
select order_item_id, order_id, order_date, order_status, customer_id, store_id, employee_id, product_id,
       quantity, unit_price, line_amount, line_amount total_amount, run_at processed_at
from taken qualify row_number() over (partition by order_item_id order by run_at desc) = 1
