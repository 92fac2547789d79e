WITH offers AS (
    SELECT DISTINCT ON (product_id, run_date) * FROM typed_products WHERE updated_at IS NOT NULL
    ORDER BY product_id, run_date, updated_at DESC, record_no DESC
)
SELECT product_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
       md5(product_id || '|' || updated_at::VARCHAR || '+00') AS scd_id,
       * EXCLUDE (product_id, run_date, record_no)
FROM offers o
WHERE NOT EXISTS (
    SELECT 1 FROM offers e
    WHERE e.product_id = o.product_id AND e.run_date < o.run_date AND e.updated_at >= o.updated_at
)
