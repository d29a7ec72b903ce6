-- Rows per landing day, and those no newer than the mark of the state just before their batch.
select 'stores' table_name, extracted_at::date landing_day, count(*) landed_rows, count(*) filter (where updated_at <= mark) late_rows,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) filter (where updated_at <= mark) max_lag_seconds
from (select distinct * from cdc_stores) r
left join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_stores) bt join cdc_stores x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.store_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
group by all
union all select 'customers' table_name, extracted_at::date landing_day, count(*) landed_rows, count(*) filter (where updated_at <= mark) late_rows,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) filter (where updated_at <= mark) max_lag_seconds
from (select distinct * from cdc_customers) r
left join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_customers) bt join cdc_customers x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.customer_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
group by all
union all select 'products' table_name, extracted_at::date landing_day, count(*) landed_rows, count(*) filter (where updated_at <= mark) late_rows,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) filter (where updated_at <= mark) max_lag_seconds
from (select distinct * from cdc_products) r
left join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_products) bt join cdc_products x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.product_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
group by all
union all select 'employees' table_name, extracted_at::date landing_day, count(*) landed_rows, count(*) filter (where updated_at <= mark) late_rows,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) filter (where updated_at <= mark) max_lag_seconds
from (select distinct * from cdc_employees) r
left join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_employees) bt join cdc_employees x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.employee_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
group by all
union all select 'orders' table_name, extracted_at::date landing_day, count(*) landed_rows, count(*) filter (where updated_at <= mark) late_rows,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) filter (where updated_at <= mark) max_lag_seconds
from (select distinct * from cdc_orders) r
left join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_orders) bt join cdc_orders x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.order_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
group by all
union all select 'order_items' table_name, extracted_at::date landing_day, count(*) landed_rows, count(*) filter (where updated_at <= mark) late_rows,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) filter (where updated_at <= mark) max_lag_seconds
from (select distinct * from cdc_order_items) r
left join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_order_items) bt join cdc_order_items x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.order_item_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
group by all
