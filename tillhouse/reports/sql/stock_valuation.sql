WITH moved AS (
    SELECT product_id, store_id, movement_date, quantity, sum(quantity) OVER shelf AS on_hand,
           sum(greatest(quantity, 0)) OVER (shelf ORDER BY movement_date DESC, movement_id DESC) - quantity AS later
    FROM stg_inventory_movements
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND quantity IS NOT NULL AND movement_date::DATE <= '2026-01-10'
    WINDOW shelf AS (PARTITION BY product_id, store_id)
), layers AS (
    SELECT m.*, least(quantity, on_hand - later)::BIGINT AS held, cost
    FROM moved m LEFT JOIN dim_product p
        ON p.product_id = m.product_id AND valid_from <= movement_date AND coalesce(movement_date < valid_to, true)
    WHERE quantity > 0 AND later < on_hand
)
SELECT product_id, store_id, sum(held)::BIGINT AS on_hand,
       coalesce(sum(held::DECIMAL(20,0) * cost), 0)::DECIMAL(38,2) AS stock_value,
       sum(IF(cost IS NULL, held, 0))::BIGINT AS uncosted_units, min(movement_date)::DATE AS oldest_received_on,
       sum(held * (DATE '2026-01-10' - movement_date::DATE))::DOUBLE / sum(held)::DOUBLE AS mean_age_days
FROM layers GROUP BY 1, 2
