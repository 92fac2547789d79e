SELECT date_trunc('quarter', sale_time)::DATE AS quarter_start, f.category, count(*) AS lines,
       coalesce(sum(net_revenue), 0) AS revenue,
       coalesce(sum(net_revenue) FILTER (f.category IS DISTINCT FROM today.category), 0) AS recategorised_revenue
FROM fct_sales_as_of f
JOIN dim_product sold USING (product_sk)
JOIN dim_product today ON today.product_id = sold.product_id AND today.is_current
GROUP BY ALL
