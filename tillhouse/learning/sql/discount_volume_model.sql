-- The normal equations in whole numbers: x is the discount in hundredths of a point.
WITH points AS (
    SELECT category, (discount_pct * 100)::HUGEINT AS x, quantity::HUGEINT AS y
    FROM stg_order_items JOIN dim_product USING (product_id)
    WHERE is_current AND quantity > 0 AND discount_pct IS NOT NULL
), sums AS (
    SELECT category, count(*) AS lines, avg(x) AS mean_x, avg(y) AS mean_y,
           nullif(lines * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
           nullif(lines * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
           (lines * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
    FROM points GROUP BY category
)
SELECT category, lines, mean_y - xy / xx * mean_x AS intercept, 100 * xy / xx AS slope, xy * xy / (xx * yy) AS r_squared
FROM sums
