SELECT id AS movement_id, product_id, store_id, movement_type, @count(quantity) AS quantity, reference_id,
       reference_type,
       @time(moved_at) AS movement_date, @time(created_at) AS created_at, @time(updated_at) AS updated_at
FROM current_inventory_movements
