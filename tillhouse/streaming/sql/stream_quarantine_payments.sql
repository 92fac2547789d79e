SELECT DISTINCT record_no, id AS payment_id, amount AS amount_paid,
       (contains(lower(payment_type), 'refund') OR amount < 0) IS TRUE AS is_refund,
       CASE amount = 0 WHEN true THEN 'flagged' WHEN false THEN 'valid' ELSE 'unrouted' END AS route,
       IF(amount = 0, 'zero_amount', NULL) AS flag_reason
FROM (SELECT *, @money(amount_paid) AS amount FROM erp_payments)
