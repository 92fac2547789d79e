WITH first_of_their_kind AS (
    SELECT * FROM snapshot_customers v
    WHERE NOT EXISTS (
        SELECT 1 FROM snapshot_customers b
        WHERE b.customer_id = v.customer_id AND b.valid_to = v.valid_from
          AND (b.segment, b.tier, b.city, b.state, b.is_deleted)
              IS NOT DISTINCT FROM (v.segment, v.tier, v.city, v.state, v.is_deleted)
    )
)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       segment, tier, city, state, is_deleted
FROM first_of_their_kind
