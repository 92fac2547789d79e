SELECT d.year, d.quarter, st.city, p.category, count(*) AS lines, sum(quantity)::BIGINT AS units,
       sum(net_revenue) AS revenue
FROM sales s
LEFT JOIN dim_date d ON d.date = s.sale_time::DATE
LEFT JOIN stg_stores st USING (store_id)
LEFT JOIN (SELECT * FROM dim_product WHERE is_current) p USING (product_id)
GROUP BY ALL
