WITH shipped AS (
    SELECT order_id, product_id, sum(quantity) AS units
    FROM sales WHERE status IN ('shipped', 'delivered') GROUP BY 1, 2
), issued AS (
    SELECT reference_id AS order_id, product_id, -sum(quantity) AS units
    FROM stg_inventory_movements WHERE movement_type = 'sale' AND reference_type = 'order' GROUP BY 1, 2
), compared AS (
    SELECT order_id, product_id, coalesce(shipped.units, 0)::BIGINT AS units_shipped,
           coalesce(issued.units, 0)::BIGINT AS units_issued
    FROM shipped FULL JOIN issued USING (order_id, product_id)
)
SELECT c.order_id, product_id, store_id, units_shipped, units_issued, units_shipped - units_issued AS gap,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN coalesce(status, '') NOT IN ('shipped', 'delivered') THEN 'not_shipped'
            WHEN units_shipped > units_issued THEN 'under_issued' ELSE 'over_issued' END AS outcome
FROM compared c LEFT JOIN stg_orders o ON o.order_id = c.order_id
WHERE c.order_id IS NOT NULL AND product_id IS NOT NULL AND units_shipped <> units_issued
