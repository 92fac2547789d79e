WITH first_load AS (
    SELECT DISTINCT ON (entity, id) *, 1 AS load_no FROM delivered_rows WHERE run_date <= DATE '2025-06-30'
    ORDER BY entity, id, changed DESC NULLS LAST, record_no DESC
), cursors AS (
    SELECT entity, max(changed) AS cursor_at FROM first_load WHERE is_incremental GROUP BY entity
), second_lake AS (
    SELECT DISTINCT ON (entity, id) *, 2 AS load_no FROM delivered_rows
    ORDER BY entity, id, changed DESC NULLS LAST, record_no DESC
), taken AS (
    SELECT * FROM first_load
    UNION ALL
    SELECT second_lake.* FROM second_lake LEFT JOIN cursors USING (entity)
    WHERE cursor_at IS NULL OR changed >= cursor_at
)
SELECT DISTINCT ON (entity, id) entity, id, record_no, changed AS updated_at, load_no FROM taken
ORDER BY entity, id, load_no DESC
