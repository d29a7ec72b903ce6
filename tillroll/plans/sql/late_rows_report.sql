-- Rows no newer than the mark of the state just before their batch, with the state rebuilt per batch.
select 'stores' table_name, count(*) late_rows, count(distinct store_id) late_keys,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) max_lag_seconds
from (select distinct * from cdc_stores) r
join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_stores) bt join cdc_stores x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.store_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
where r.updated_at <= m.mark
union all select 'customers' table_name, count(*) late_rows, count(distinct customer_id) late_keys,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) max_lag_seconds
from (select distinct * from cdc_customers) r
join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_customers) bt join cdc_customers x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.customer_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
where r.updated_at <= m.mark
union all select 'products' table_name, count(*) late_rows, count(distinct product_id) late_keys,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) max_lag_seconds
from (select distinct * from cdc_products) r
join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_products) bt join cdc_products x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.product_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
where r.updated_at <= m.mark
union all select 'employees' table_name, count(*) late_rows, count(distinct employee_id) late_keys,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) max_lag_seconds
from (select distinct * from cdc_employees) r
join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_employees) bt join cdc_employees x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.employee_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
where r.updated_at <= m.mark
union all select 'orders' table_name, count(*) late_rows, count(distinct order_id) late_keys,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) max_lag_seconds
from (select distinct * from cdc_orders) r
join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_orders) bt join cdc_orders x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.order_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
where r.updated_at <= m.mark
union all select 'order_items' table_name, count(*) late_rows, count(distinct order_item_id) late_keys,
       max((epoch_us(mark) - epoch_us(updated_at)) // 1000000) max_lag_seconds
from (select distinct * from cdc_order_items) r
join (select b, max(updated_at) mark from (
        select bt.b, x.* from (select distinct extracted_at b from cdc_order_items) bt join cdc_order_items x on x.extracted_at < bt.b
        qualify row_number() over (partition by bt.b, x.order_item_id order by x.extracted_at desc) = 1) group by b) m
  on r.extracted_at = m.b
where r.updated_at <= m.mark
