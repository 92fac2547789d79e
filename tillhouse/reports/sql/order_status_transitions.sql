WITH entries AS (
    SELECT order_id, version_no, valid_from, status
    FROM scd2_from_log
    QUALIFY version_no = 1 OR status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY valid_from)
), steps AS (
    SELECT order_id, version_no, lag(status) OVER w AS from_status, status AS to_status,
           epoch_us(valid_from) - epoch_us(lag(valid_from) OVER w) AS microseconds
    FROM entries
    WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg(microseconds) / 3600e6 AS mean_hours
FROM steps
WHERE version_no > 1
GROUP BY ALL
