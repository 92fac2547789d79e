WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS kind, trim(lower(email), ' ') AS contact FROM current_customers WHERE email LIKE '%@%'
    UNION ALL
    SELECT id, 'phone', regexp_replace(phone, '\D', '', 'g') FROM current_customers WHERE regexp_matches(phone, '\d')
), links AS (
    SELECT a.id, b.id AS other FROM contacts a JOIN contacts b USING (kind, contact)
), reach AS (
    SELECT id AS customer_id, id FROM current_customers
    UNION
    SELECT customer_id, other FROM reach JOIN links USING (id)
)
SELECT customer_id, min(id) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
