-- uses: fact_orders
-- A first load on an empty lake returns the order-line fact.
select * from fact_orders
