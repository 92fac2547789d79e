SELECT segment, count(DISTINCT order_id) AS total_orders, sum(line_total) AS total_revenue,
       total_revenue::DOUBLE / total_orders AS avg_order_value
FROM sales JOIN dim_customer USING (customer_id)
WHERE is_current
GROUP BY segment
