SELECT customer_id, count(DISTINCT order_id) AS orders, coalesce(sum(line_total), 0) AS revenue,
       max(sale_time)::DATE AS last_sale_on, (DATE '2026-01-10' - last_sale_on)::INT AS idle_days,
       IF(idle_days > 180, 'at_risk', IF(revenue >= 100000, 'high_value', 'regular')) AS band
FROM sales SEMI JOIN dim_customer USING (customer_id)
WHERE sale_time < TIMESTAMP '2026-01-11'
GROUP BY customer_id
