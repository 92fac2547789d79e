WITH named AS (
    SELECT entity, unnest(fields) AS field_name FROM declared_fields
    UNION SELECT entity, unnest(json_keys(record)) FROM page_records
)
SELECT entity, field_name, list_contains(fields, field_name) AS is_expected,
       count(*) FILTER (list_contains(json_keys(record), field_name)) AS records_with,
       count(*) FILTER (json_type(record, '/' || field_name) = 'NULL') AS records_null,
       count(*) FILTER (NOT list_contains(json_keys(record), field_name)) AS records_without
FROM named JOIN declared_fields USING (entity) LEFT JOIN page_records USING (entity)
GROUP BY ALL
