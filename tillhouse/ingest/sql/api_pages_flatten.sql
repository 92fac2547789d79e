SELECT page_id, position, entity, id, record ->> 'created_at' AS created_at, updated_at,
       list_unique(json_keys(record))::INT AS field_count
FROM page_records
