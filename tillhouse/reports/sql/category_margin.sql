SELECT category, count(*) AS lines, sum(quantity::DECIMAL(20,0) * price) AS list_revenue,
       sum(quantity::DECIMAL(20,0) * (price - cost)) AS list_margin,
       list_margin::DOUBLE / nullif(list_revenue, 0)::DOUBLE AS margin_rate,
       avg(coalesce(discount_pct, 0)::DOUBLE) / 100 AS discount_rate
FROM stg_order_items JOIN dim_product USING (product_id)
WHERE is_current AND quantity IS NOT NULL AND price IS NOT NULL AND cost IS NOT NULL
GROUP BY category
