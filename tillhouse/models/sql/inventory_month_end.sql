WITH month_ends AS (SELECT date AS month_end FROM dim_date WHERE date = last_day(date))
SELECT product_id, store_id, month_end,
       coalesce(sum(quantity) FILTER (quantity > 0 AND last_day(movement_date) = month_end), 0)::BIGINT AS quantity_in,
       coalesce(-sum(quantity) FILTER (quantity < 0 AND last_day(movement_date) = month_end),
        0)::BIGINT AS quantity_out,
       sum(quantity)::BIGINT AS on_hand, max(movement_date)::DATE AS last_moved_on
FROM stg_inventory_movements JOIN month_ends ON movement_date::DATE <= month_end
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
