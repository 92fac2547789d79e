SELECT page_id, entity, request_cursor, body
FROM (SELECT DISTINCT * REPLACE (try_cast(body AS JSON) AS body) FROM erp_api_pages)
WHERE http_status = 200 AND json_type(body) = 'OBJECT'
