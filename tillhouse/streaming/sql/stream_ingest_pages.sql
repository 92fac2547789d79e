SELECT p.entity, count(DISTINCT page_id) AS pages,
       count(DISTINCT page_id) FILTER (page_id NOT IN (SELECT page_id FROM good_pages)) AS bad_pages,
       count(id) AS landed, count(position) - count(id) AS rejected, count(DISTINCT id) AS distinct_ids,
       max(changed) FILTER (id IS NOT NULL) AS latest_updated_at
FROM (SELECT DISTINCT page_id, entity FROM erp_api_pages) p LEFT JOIN page_records USING (page_id)
GROUP BY p.entity
