-- Each current order line with its current order, if any.
SELECT i.*, o.* EXCLUDE (order_id, created_at, updated_at), coalesce(o.ordered_at, i.created_at) AS sale_time
FROM stg_order_items i LEFT JOIN stg_orders o USING (order_id)
