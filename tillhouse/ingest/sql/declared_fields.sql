SELECT entity, string_split('id ' || own || ' created_at updated_at', ' ') AS fields
FROM (VALUES
    ('customers', 'first_name last_name email phone segment tier address city state is_deleted effective_from'),
    ('products', 'name sku category sub_category brand supplier cost_price selling_price is_deleted effective_from'),
    ('stores', 'name city state address phone manager_name opened_date'),
    ('employees', 'store_id first_name last_name email role hired_date is_deleted'),
    ('orders', 'customer_id store_id employee_id status discount_code discount_amount total_amount '
        || 'ordered_at paid_at shipped_at delivered_at cancelled_at'),
    ('order_items', 'order_id product_id quantity unit_price discount_pct line_total'),
    ('payments', 'order_id customer_id payment_method_id amount_paid currency status payment_type paid_at'),
    ('inventory_movements', 'product_id store_id movement_type quantity reference_id reference_type moved_at')
) AS declared(entity, own)
