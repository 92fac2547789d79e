-- The rows of all eight feeds. content lists the values of every source column but updated_at.
WITH feeds AS (
    SELECT 'customers' AS entity, * FROM erp_customers
    UNION ALL BY NAME SELECT 'products' AS entity, * FROM erp_products
    UNION ALL BY NAME SELECT 'stores' AS entity, * FROM erp_stores
    UNION ALL BY NAME SELECT 'employees' AS entity, * FROM erp_employees
    UNION ALL BY NAME SELECT 'orders' AS entity, * FROM erp_orders
    UNION ALL BY NAME SELECT 'order_items' AS entity, * FROM erp_order_items
    UNION ALL BY NAME SELECT 'payments' AS entity, * FROM erp_payments
    UNION ALL BY NAME SELECT 'inventory_movements' AS entity, * FROM erp_inventory_movements
)
SELECT entity, id, run_date, record_no, updated_at, @time(updated_at) AS changed,
       entity NOT IN ('stores', 'employees') AS is_incremental,
       list_value(*COLUMNS(* EXCLUDE (entity, updated_at, run_date, record_no))) AS content
FROM feeds
