WITH states AS (
    SELECT DISTINCT ON (product_id, updated_at) * FROM typed_products WHERE updated_at IS NOT NULL
    ORDER BY product_id, updated_at, record_no DESC
)
SELECT product_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
       valid_to IS NULL AS is_current, product_name, category, price, cost, is_deleted
FROM states
