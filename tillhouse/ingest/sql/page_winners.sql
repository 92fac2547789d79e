-- The record that is landed for each entity and id.
SELECT DISTINCT ON (entity, id) * FROM page_records JOIN declared_fields USING (entity) WHERE id IS NOT NULL
ORDER BY entity, id, changed DESC NULLS LAST, page_id DESC, position DESC
