WITH held AS (
    SELECT DISTINCT ON (entity, id) * FROM delivered_rows ORDER BY entity, id, changed DESC NULLS LAST, record_no DESC
)
SELECT entity, id, IF(w.page_id IS NULL, h.updated_at, w.updated_at) AS updated_at,
       CASE WHEN w.page_id IS NULL THEN 'kept' WHEN h.record_no IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       list_count(IF(w.page_id IS NULL, list_append(content, h.updated_at), [record ->> name FOR name IN fields]))::INT
           AS filled_fields
FROM held h FULL JOIN page_winners w USING (entity, id)
