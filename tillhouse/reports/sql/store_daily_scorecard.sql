WITH placed AS (
    SELECT store_id, created_at::DATE AS business_date, count(*) AS n FROM stg_orders GROUP BY ALL
), sold AS (
    SELECT store_id, sale_time::DATE AS business_date, sum(line_total) AS net FROM sales GROUP BY ALL
), paid AS (
    SELECT store_id, p.paid_at::DATE AS business_date, sum(amount_paid) AS amount
    FROM stg_payments p JOIN stg_orders USING (order_id) WHERE amount_paid <> 0 GROUP BY ALL
), moved AS (
    SELECT store_id, movement_date::DATE AS business_date,
           sum(quantity) FILTER (quantity > 0) AS came, -sum(quantity) FILTER (quantity < 0) AS went
    FROM stg_inventory_movements GROUP BY ALL
)
SELECT store_id, business_date, coalesce(n, 0) AS orders, coalesce(net, 0) AS net_revenue,
       coalesce(amount, 0) AS amount_paid,
       coalesce(came, 0)::BIGINT AS quantity_in, coalesce(went, 0)::BIGINT AS quantity_out
FROM placed
FULL JOIN sold USING (store_id, business_date)
FULL JOIN paid USING (store_id, business_date)
FULL JOIN moved USING (store_id, business_date)
WHERE business_date IS NOT NULL AND store_id IN (SELECT id FROM erp_stores)
