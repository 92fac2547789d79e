SELECT DISTINCT ON (product_id) * EXCLUDE (run_date, record_no)
FROM typed_products
ORDER BY product_id, updated_at DESC NULLS LAST, record_no DESC
