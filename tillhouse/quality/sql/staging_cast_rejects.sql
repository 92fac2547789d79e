WITH cells AS (
    UNPIVOT (
        SELECT 'customers' AS entity, * FROM erp_customers
        UNION BY NAME SELECT 'products' AS entity, * FROM erp_products
        UNION BY NAME SELECT 'stores' AS entity, * FROM erp_stores
        UNION BY NAME SELECT 'employees' AS entity, * FROM erp_employees
        UNION BY NAME SELECT 'orders' AS entity, * FROM erp_orders
        UNION BY NAME SELECT 'order_items' AS entity, * FROM erp_order_items
        UNION BY NAME SELECT 'payments' AS entity, * FROM erp_payments
        UNION BY NAME SELECT 'inventory_movements' AS entity, * FROM erp_inventory_movements
    ) ON COLUMNS(* EXCLUDE (entity, id, run_date, record_no)) INTO NAME column_name VALUE raw_value
), marked AS (
    SELECT entity, record_no, column_name, id,
           CASE WHEN column_name SIMILAR TO '.*_at|effective_from' THEN 'time'
                WHEN column_name SIMILAR TO '.*_date' THEN 'date'
                WHEN column_name SIMILAR TO '.*(price|amount|total).*' THEN 'money'
                WHEN column_name = 'discount_pct' THEN 'percent'
                WHEN column_name = 'quantity' THEN 'count'
                WHEN column_name = 'is_deleted' THEN 'flag' END AS expected_kind,
           raw_value
    FROM cells
)
SELECT * FROM marked
WHERE CASE expected_kind
    WHEN 'time' THEN @time(raw_value) IS NULL
    WHEN 'date' THEN @date(raw_value) IS NULL
    WHEN 'money' THEN @money(raw_value) IS NULL
    WHEN 'percent' THEN @percent(raw_value) IS NULL
    WHEN 'count' THEN @count(raw_value) IS NULL
    WHEN 'flag' THEN @flag(raw_value) IS NULL
END
