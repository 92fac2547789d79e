SELECT DISTINCT entity, record_no, id, changed AS updated_at, IF(last_updated_at IS NULL, 'full', 'incremental') AS mode
FROM delivered_rows LEFT JOIN erp_watermarks ON entity_name = entity AND is_incremental
WHERE last_updated_at IS NULL OR changed >= last_updated_at
