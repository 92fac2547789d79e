WITH batch AS (
    SELECT entity AS entity_name, max(changed) AS batch_max FROM page_winners
    WHERE changed IS NOT NULL AND entity NOT IN ('stores', 'employees') GROUP BY entity
)
SELECT entity_name, greatest(last_updated_at, batch_max) AS last_updated_at,
       IF(batch_max IS NULL, last_run_at, TIMESTAMP '2026-02-01') AS last_run_at, batch_max
FROM erp_watermarks FULL JOIN batch USING (entity_name)
