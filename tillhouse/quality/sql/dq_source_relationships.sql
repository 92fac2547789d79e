WITH links(entity, column_name) AS (
    VALUES ('orders', 'customer_id'), ('orders', 'store_id'), ('orders', 'employee_id'),
           ('order_items', 'order_id'), ('order_items', 'product_id'), ('payments', 'order_id'),
           ('payments', 'customer_id'),
           ('inventory_movements', 'product_id'), ('inventory_movements', 'store_id'), ('employees', 'store_id')
), children AS (
    SELECT 'orders' AS entity, to_json(r) AS record FROM current_orders r
    UNION ALL SELECT 'order_items', to_json(r) FROM current_order_items r
    UNION ALL SELECT 'payments', to_json(r) FROM current_payments r
    UNION ALL SELECT 'inventory_movements', to_json(r) FROM current_inventory_movements r
    UNION ALL SELECT 'employees', to_json(r) FROM current_employees r
), named AS (
    SELECT *, record ->> column_name AS value, replace(column_name, '_id', 's') AS parent
    FROM links LEFT JOIN children USING (entity)
)
SELECT n.entity, column_name, count(record) AS checked_rows, count(record) - count(value) AS null_rows,
       count(value) FILTER (p.id IS NULL) AS orphan_rows, count(DISTINCT value) FILTER (p.id IS NULL) AS orphan_keys
FROM named n LEFT JOIN (SELECT DISTINCT entity, id FROM delivered_rows) p ON p.entity = parent AND p.id = value
GROUP BY ALL
