WITH daily AS (
    SELECT store_id, date, sum(line_total) AS revenue
    FROM sales SEMI JOIN stg_stores USING (store_id) JOIN dim_date ON date = sale_time::DATE GROUP BY ALL
), kinds AS (
    SELECT store_id, IF(is_public_holiday, 'holiday', IF(is_weekend, 'weekend', 'weekday')) AS day_kind,
           count(*) AS days, coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(revenue), 0)::DOUBLE / count(*) AS revenue_per_day
    FROM (SELECT store_id, min(date) AS opens, max(date) AS closes FROM daily GROUP BY store_id)
    JOIN dim_date ON date BETWEEN opens AND closes
    LEFT JOIN daily USING (store_id, date)
    GROUP BY 1, 2
)
SELECT k.*, k.revenue_per_day / nullif(w.revenue_per_day, 0) AS uplift
FROM kinds k LEFT JOIN kinds w ON w.store_id = k.store_id AND w.day_kind = 'weekday'
