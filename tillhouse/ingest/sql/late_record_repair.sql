WITH lake AS (
    SELECT DISTINCT ON (entity, id) * FROM delivered_rows ORDER BY entity, id, changed DESC NULLS LAST, record_no DESC
)
SELECT entity, id, changed AS updated_at, IF(load_no IS NULL, 'insert', 'update') AS change_kind
FROM lake LEFT JOIN lake_to_warehouse_load loaded USING (entity, id)
WHERE lake.record_no IS DISTINCT FROM loaded.record_no
