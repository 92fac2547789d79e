-- Every delivered customer record, typed and masked.
SELECT id AS customer_id, first_name, last_name,
       substring(first_name, 1, 1) || '. ' || last_name AS customer_name,
       md5(trim(lower(email), ' ')) AS email_hash,
       regexp_extract(email, '@([^@]*)', 1) AS email_domain,
       'REDACTED' AS phone, segment, tier, 'REDACTED' AS address, city, state,
       @flag(is_deleted) AS is_deleted, @time(effective_from) AS effective_from,
       @time(created_at) AS created_at, @time(updated_at) AS updated_at, run_date, record_no
FROM erp_customers
