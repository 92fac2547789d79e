WITH elements AS (
    SELECT page_id, entity, unnest(items) AS record, generate_subscripts(items, 1)::INT AS position
    FROM (SELECT *, json_extract(body, '$.data[*]') AS items FROM good_pages)
), texts AS (
    SELECT *, record ->> 'id' AS id, record ->> 'updated_at' AS updated_at FROM elements
    WHERE json_type(record) = 'OBJECT'
)
SELECT *, @time(updated_at) AS changed FROM texts
