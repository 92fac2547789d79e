SELECT order_item_id, order_id, product_id, i.created_at, net_revenue,
       IF(order_id IS NULL, 'no_order_id', 'unknown_order') AS reason
FROM stg_order_items i ANTI JOIN erp_orders o ON o.id = i.order_id
