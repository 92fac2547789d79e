WITH sold AS (
    SELECT product_name, category, sum(line_total) AS total_revenue, sum(quantity)::BIGINT AS units_sold
    FROM stg_order_items JOIN dim_product USING (product_id) WHERE is_current GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST))::INT
           AS position, *
FROM sold
QUALIFY position <= 10
