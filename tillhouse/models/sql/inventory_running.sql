SELECT product_id, store_id, movement_date::DATE AS snapshot_date, sum(quantity)::BIGINT AS net_quantity,
       (sum(sum(quantity)) OVER (PARTITION BY product_id,
         store_id ORDER BY movement_date::DATE))::BIGINT AS running_on_hand
FROM stg_inventory_movements
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND movement_date IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1, 2, 3
