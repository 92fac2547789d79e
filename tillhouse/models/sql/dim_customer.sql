SELECT md5(customer_id || '-' || scd_id) AS customer_sk, customer_id, customer_name, email_hash, email_domain, phone,
       segment, city, state, is_deleted, valid_from, valid_to, valid_to IS NULL AS is_current
FROM snapshot_customers
