SELECT entity, id, last(record_no ORDER BY changed, record_no) AS record_no, max(changed) AS updated_at,
       min(changed)::DATE AS first_day, count(DISTINCT changed::DATE) AS days_loaded
FROM delivered_rows
WHERE is_incremental AND changed::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY entity, id
