WITH weeks AS (
    SELECT store_id, date_trunc('week', sale_time)::DATE AS week_start,
           sum(coalesce(line_total, 0))::DECIMAL(38,2) AS revenue
    FROM sales SEMI JOIN stg_stores USING (store_id) WHERE sale_time IS NOT NULL GROUP BY ALL
)
SELECT w.*, p.revenue AS previous_revenue, w.revenue - p.revenue AS revenue_change,
       (w.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS change_ratio
FROM weeks w LEFT JOIN weeks p ON p.store_id = w.store_id AND p.week_start = w.week_start - 7
