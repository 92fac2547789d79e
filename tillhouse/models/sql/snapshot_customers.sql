WITH offers AS (
    SELECT DISTINCT ON (customer_id, run_date) * FROM typed_customers WHERE updated_at IS NOT NULL
    ORDER BY customer_id, run_date, updated_at DESC, record_no DESC
)
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       md5(customer_id || '|' || updated_at::VARCHAR || '+00') AS scd_id,
       * EXCLUDE (customer_id, run_date, record_no)
FROM offers o
WHERE NOT EXISTS (
    SELECT 1 FROM offers e
    WHERE e.customer_id = o.customer_id AND e.run_date < o.run_date AND e.updated_at >= o.updated_at
)
