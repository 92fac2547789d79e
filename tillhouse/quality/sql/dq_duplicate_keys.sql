SELECT entity, id, count(*) AS row_count, count(DISTINCT record_no) AS records, count(DISTINCT changed) AS change_times,
       count(DISTINCT (changed, content)) FILTER (changed IS NOT NULL) > count(DISTINCT changed) AS has_conflict
FROM delivered_rows
GROUP BY entity, id
HAVING count(*) > 1
