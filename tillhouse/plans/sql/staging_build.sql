WITH filled AS (
    SELECT 'stg_customers' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_customers
    UNION ALL BY NAME SELECT 'stg_products' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_products
    UNION ALL BY NAME SELECT 'stg_stores' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_stores
    UNION ALL BY NAME SELECT 'stg_employees' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_employees
    UNION ALL BY NAME SELECT 'stg_orders' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_orders
    UNION ALL BY NAME SELECT 'stg_order_items' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM stg_order_items
    UNION ALL BY NAME SELECT 'stg_payments' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stg_payments
    UNION ALL BY NAME SELECT 'stg_inventory_movements' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM stg_inventory_movements
)
SELECT view_name, column_name, row_count, row_count - present AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (view_name, row_count)) INTO NAME column_name VALUE present)
