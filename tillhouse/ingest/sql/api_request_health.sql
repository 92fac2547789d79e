WITH pages AS (
    SELECT DISTINCT page_id, entity, request_cursor, http_status,
           page_id IN (SELECT page_id FROM good_pages) AS is_good
    FROM erp_api_pages
), by_cursor AS (
    SELECT *, bool_or(is_good) OVER (PARTITION BY entity, request_cursor) AS is_answered FROM pages
)
SELECT entity, count(*) AS responses, count(*) FILTER (is_good) AS good,
       count(*) FILTER (http_status = 429) AS rate_limited, count(*) FILTER (http_status >= 500) AS server_errors,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 200 AND NOT is_good) AS bad_bodies,
       count(DISTINCT request_cursor) FILTER (is_answered AND NOT is_good) AS recovered,
       count(DISTINCT request_cursor) FILTER (NOT is_answered) AS abandoned
FROM by_cursor
GROUP BY entity
