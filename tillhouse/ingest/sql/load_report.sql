WITH runs AS (
    SELECT entity, run_date, count(*) AS rows_read, count(DISTINCT record_no) AS records,
           count(DISTINCT id) FILTER (run_date = first_run) AS inserted,
           count(DISTINCT id) FILTER (run_date > first_run) AS updated,
           count(DISTINCT record_no) FILTER (changed IS NULL) AS undated
    FROM (SELECT *, min(run_date) OVER (PARTITION BY entity, id) AS first_run FROM delivered_rows)
    GROUP BY ALL
)
SELECT *,
       (SELECT sum(inserted) FROM runs e WHERE e.entity = r.entity AND e.run_date <= r.run_date)::BIGINT AS table_rows
FROM runs r
