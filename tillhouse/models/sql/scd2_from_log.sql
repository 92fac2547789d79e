WITH states AS (
    SELECT DISTINCT ON (id, valid_from) *, @time(updated_at) AS valid_from FROM erp_orders
    ORDER BY id, valid_from, record_no DESC
)
SELECT id AS order_id, valid_from, lead(valid_from) OVER w AS valid_to, (row_number() OVER w)::INT AS version_no,
       lead(valid_from) OVER w IS NULL AS is_current, status, store_id, @money(total_amount) AS total_amount
FROM states
WHERE valid_from IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY valid_from)
