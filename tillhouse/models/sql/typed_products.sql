-- Every delivered product record, typed.
SELECT id AS product_id, name AS product_name, sku, category, sub_category, brand, supplier,
       @money(cost_price) AS cost, @money(selling_price) AS price,
       @flag(is_deleted) AS is_deleted, @time(effective_from) AS effective_from,
       @time(created_at) AS created_at, @time(updated_at) AS updated_at, run_date, record_no
FROM erp_products
