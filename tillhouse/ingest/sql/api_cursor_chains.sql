-- A breadth-first search that carries the pages seen so far along with each level.
WITH RECURSIVE pages AS (
    SELECT *, (body -> 'has_more')::VARCHAR IS NOT DISTINCT FROM 'true' AS has_more,
           body ->> 'next_cursor' AS next_cursor
    FROM good_pages
), follows AS (
    SELECT a.page_id, b.page_id AS next_id
    FROM pages a JOIN pages b ON a.entity = b.entity AND a.next_cursor = b.request_cursor
    WHERE a.has_more AND a.next_cursor <> ''
), reached AS (
    SELECT page_id, page_id AS first_page_id, 1 AS page_no, list(page_id) OVER () AS seen
    FROM pages WHERE request_cursor IS NULL
    UNION ALL
    SELECT next_id, min(first_page_id), min(page_no) + 1, any_value(seen) || list(next_id) OVER ()
    FROM reached JOIN follows USING (page_id) WHERE NOT list_contains(seen, next_id) GROUP BY next_id
)
SELECT page_id, entity, first_page_id, page_no,
       CASE WHEN NOT has_more THEN 'last' WHEN coalesce(next_cursor, '') = '' THEN 'no_cursor'
            WHEN page_id NOT IN (SELECT page_id FROM follows) THEN 'broken' ELSE 'continues' END AS ending,
       (SELECT count(*) FROM page_records r WHERE r.page_id = pages.page_id)::INT AS record_count
FROM pages LEFT JOIN reached USING (page_id)
