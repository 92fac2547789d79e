SELECT customer_id, product_id, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(line_total) AS revenue, max(sale_time) AS last_sale_at
FROM sales JOIN dim_customer USING (customer_id)
WHERE is_current AND is_deleted
GROUP BY ALL
