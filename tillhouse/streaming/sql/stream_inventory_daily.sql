SELECT movement_date::DATE AS snapshot_date, product_id, store_id, count(*) AS movements,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS quantity_in,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS quantity_out,
       quantity_in - quantity_out AS net_quantity
FROM stg_inventory_movements
WHERE movement_date IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
GROUP BY 1, 2, 3
