WITH kpis AS (
    SELECT store_id, store_name, count(*) AS orders,
           count(*) FILTER (status = 'paid' AND shipped_at IS NULL) AS stuck_in_paid,
           count(*) FILTER (delivered_at >= ordered_at) AS timed_deliveries,
           avg(epoch_us(delivered_at) - epoch_us(ordered_at)) FILTER (delivered_at >= ordered_at) / 86400e6
               AS mean_days_to_delivery
    FROM stg_orders JOIN stg_stores USING (store_id) GROUP BY ALL
)
SELECT *, IF(timed_deliveries > 0,
             (SELECT 1 + count(*) FROM kpis f WHERE f.mean_days_to_delivery < k.mean_days_to_delivery),
                    NULL)::INT AS speed_rank
FROM kpis k
