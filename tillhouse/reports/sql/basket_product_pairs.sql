WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM stg_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 5
