SELECT md5(payment_id) AS flagged_payment_sk, payment_id, order_id, amount_paid,
       IF(amount_paid = 0, 'zero_amount', 'unexplained_negative') AS flag_reason, TIMESTAMP '2026-02-01' AS flagged_at
FROM stg_payments
WHERE IF(contains(lower(payment_type), 'refund'), amount_paid = 0, amount_paid <= 0)
