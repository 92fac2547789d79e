SELECT report,
       (row_number() OVER (PARTITION BY report ORDER BY amount DESC NULLS LAST, label NULLS LAST, detail NULLS LAST))::INT
           AS position,
       label, detail, volume, amount, avg_order_value
FROM (
    SELECT 'revenue_by_store', store_name, city, NULL, total_revenue, NULL FROM revenue_by_store
    UNION ALL SELECT 'customer_segments', segment, NULL, total_orders, total_revenue, avg_order_value FROM customer_segments
    UNION ALL SELECT 'payment_method_split', method_name, NULL, transactions, total_amount, NULL FROM payment_method_split
    UNION ALL SELECT 'flagged_summary', flag_reason, NULL, records, total_amount, NULL FROM flagged_summary
    WHERE refund_rule = 'type_or_sign'
    UNION ALL SELECT 'top_products', product_name, category, units_sold, total_revenue, NULL FROM top_products
) AS pack(report, label, detail, volume, amount, avg_order_value)
