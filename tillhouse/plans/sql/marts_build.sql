SELECT table_name, row_count, control_total::DECIMAL(38,2) AS control_total, unlinked_rows
FROM (
    SELECT 'dim_customer', count(*), count(*) FILTER (is_current), NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (is_current), NULL FROM dim_product
    UNION ALL SELECT 'dim_store', count(*), NULL, NULL FROM dim_store
    UNION ALL SELECT 'dim_employee', count(*), NULL, NULL FROM dim_employee
    UNION ALL SELECT 'dim_payment_method', count(*), NULL, NULL FROM dim_payment_method
    UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM dim_date
    UNION ALL SELECT 'flagged_payments', count(*), coalesce(sum(amount_paid), 0), NULL FROM flagged_payments
    UNION ALL SELECT 'fct_sales', count(*), coalesce(sum(net_revenue), 0),
        count(*) - count(date_sk || customer_sk || product_sk || store_sk || employee_sk) FROM fct_sales
    UNION ALL SELECT 'fct_payments', count(*), coalesce(sum(amount_paid), 0),
        count(*) - count(date_sk || customer_sk || store_sk || payment_method_sk) FROM fct_payments
    UNION ALL SELECT 'fct_inventory_daily', count(*), coalesce(sum(quantity_on_hand), 0)::BIGINT,
        count(*) - count(snapshot_date_sk || product_sk || store_sk) FROM fct_inventory_daily
    UNION ALL SELECT 'fct_order_lifecycle', count(*), count(*) FILTER (current_status = 'delivered'),
        count(*) - count(order_date_sk || customer_sk || store_sk || employee_sk) FROM fct_order_lifecycle
) AS marts(table_name, row_count, control_total, unlinked_rows)
