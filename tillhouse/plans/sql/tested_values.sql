-- Every value that a test of the marts looks at, with the failures it causes. A test of an empty mart has one row.
WITH marts(table_name, own_key, required, linked) AS (
    VALUES ('dim_customer', 'customer_sk', ['customer_id'], []),
           ('dim_product', 'product_sk', ['product_id'], []),
           ('dim_store', 'store_sk', ['store_id'], []),
           ('dim_employee', 'employee_sk', ['employee_id'], []),
           ('dim_payment_method', 'payment_method_sk', [], []),
           ('dim_date', 'date_sk', [], []),
           ('flagged_payments', 'flagged_payment_sk', ['payment_id'], []),
           ('fct_sales', 'sales_sk', ['date_sk', 'net_revenue'],
            ['date_sk', 'customer_sk', 'product_sk', 'store_sk', 'employee_sk']),
           ('fct_payments', 'payment_sk', ['date_sk', 'amount_paid'],
            ['date_sk', 'customer_sk', 'store_sk', 'payment_method_sk']),
           ('fct_inventory_daily', 'inventory_sk', ['snapshot_date_sk'],
            ['snapshot_date_sk', 'product_sk', 'store_sk']),
           ('fct_order_lifecycle', 'lifecycle_sk', ['order_date_sk'], ['order_date_sk', 'customer_sk', 'store_sk'])
), tests AS (
    SELECT 'not_null' AS test_name, table_name, unnest(list_append(required, own_key)) AS column_name FROM marts
    UNION ALL SELECT 'unique', table_name, own_key FROM marts
    UNION ALL SELECT 'relationships', table_name, unnest(linked) FROM marts
    UNION ALL VALUES ('no_flagged', 'fct_payments', 'payment_id'), ('not_negative', 'fct_sales', 'net_revenue')
), stored AS (
    SELECT 'dim_customer' AS table_name, to_json(r) AS record FROM dim_customer r
    UNION ALL SELECT 'dim_product', to_json(r) FROM dim_product r
    UNION ALL SELECT 'dim_store', to_json(r) FROM dim_store r
    UNION ALL SELECT 'dim_employee', to_json(r) FROM dim_employee r
    UNION ALL SELECT 'dim_payment_method', to_json(r) FROM dim_payment_method r
    UNION ALL SELECT 'dim_date', to_json(r) FROM dim_date r
    UNION ALL SELECT 'flagged_payments', to_json(r) FROM flagged_payments r
    UNION ALL SELECT 'fct_sales', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_sales) r
    UNION ALL SELECT 'fct_payments', to_json(r) FROM fct_payments r
    UNION ALL SELECT 'fct_inventory_daily', to_json(r) FROM fct_inventory_daily r
    UNION ALL SELECT 'fct_order_lifecycle', to_json(r) FROM fct_order_lifecycle r
), counted AS (
    SELECT test_name, table_name, column_name, record ->> column_name AS value, count(record) AS n,
           'dim_' || regexp_replace(column_name, '^(snapshot|order)_|_sk$', '', 'g') AS parent
    FROM tests LEFT JOIN stored USING (table_name) GROUP BY ALL
)
SELECT c.test_name, c.table_name, c.column_name, c.value,
       CASE c.test_name
           WHEN 'not_null' THEN IF(c.value IS NULL, c.n, 0)
           WHEN 'unique' THEN IF(c.value IS NOT NULL AND c.n > 1, 1, 0)
           WHEN 'relationships' THEN IF(c.value IS NOT NULL AND k.value IS NULL, c.n, 0)
           WHEN 'no_flagged' THEN IF(c.value IN (SELECT payment_id FROM flagged_payments), c.n, 0)
           WHEN 'not_negative' THEN IF(try_cast(c.value AS DOUBLE) < 0, c.n, 0)
       END AS failures
FROM counted c LEFT JOIN counted k ON k.test_name = 'unique' AND k.table_name = c.parent AND k.value = c.value
