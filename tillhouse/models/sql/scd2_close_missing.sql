-- Walks through the lists one at a time, carrying each employee's open version.
WITH RECURSIVE lists AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM erp_employees GROUP BY run_date
), listed AS (
    SELECT DISTINCT ON (id, n) id, n, run_date, @time(updated_at) AS changed, store_id, role
    FROM erp_employees JOIN lists USING (run_date)
    ORDER BY id, n, changed DESC NULLS LAST, record_no DESC
), walk(id, n, opened_on, changed, closed, reason) AS (
    SELECT DISTINCT id, 0::BIGINT, NULL::DATE, NULL::TIMESTAMP, NULL::DATE, NULL::VARCHAR FROM listed
    UNION ALL
    SELECT id, n, IF(stays, held_on, run_date), IF(stays, held, changed), IF(stays, NULL, held_on),
           IF(run_date IS NULL, 'missing', 'changed')
    FROM (
        SELECT w.id, w.n + 1 AS n, w.opened_on AS held_on, w.changed AS held, l.run_date, l.changed,
               w.opened_on IS NOT NULL AND l.id IS NOT NULL
                   AND coalesce(l.changed, '-infinity') <= coalesce(w.changed, '-infinity') AS stays
        FROM walk w JOIN lists ON lists.n = w.n + 1 LEFT JOIN listed l ON l.id = w.id AND l.n = lists.n
    )
)
SELECT o.id AS employee_id, o.run_date AS opened_on, lists.run_date AS closed_on, c.reason AS close_reason,
       o.changed AS updated_at, o.store_id, o.role
FROM listed o
SEMI JOIN walk w ON w.id = o.id AND w.opened_on = o.run_date
LEFT JOIN walk c ON c.id = o.id AND c.closed = o.run_date
LEFT JOIN lists ON lists.n = c.n
