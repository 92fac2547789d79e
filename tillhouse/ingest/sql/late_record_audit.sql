WITH runs AS (
    SELECT entity, run_date, max(changed) AS latest FROM delivered_rows WHERE is_incremental GROUP BY ALL
), cursors AS (
    SELECT r.entity, r.run_date, max(e.latest) AS cursor_at
    FROM runs r JOIN runs e ON e.entity = r.entity AND e.run_date < r.run_date GROUP BY ALL
)
SELECT r.entity, r.record_no, r.id, r.run_date, r.changed AS updated_at, cursor_at,
       CASE WHEN count(e.id) = 0 THEN 'new_id' WHEN bool_or(e.changed >= r.changed) THEN 'stale'
            ELSE 'missed_update' END AS kind
FROM delivered_rows r
JOIN cursors c ON c.entity = r.entity AND c.run_date = r.run_date AND r.changed < cursor_at
LEFT JOIN delivered_rows e ON e.entity = r.entity AND e.id = r.id AND e.run_date < r.run_date
GROUP BY 1, 2, 3, 4, 5, 6
