SELECT DISTINCT ON (customer_id) * EXCLUDE (run_date, record_no)
FROM typed_customers
ORDER BY customer_id, updated_at DESC NULLS LAST, record_no DESC
