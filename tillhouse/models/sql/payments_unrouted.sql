SELECT id AS payment_id, order_id, customer_id, @time(paid_at) AS paid_at, amount_paid AS raw_amount,
       IF(amount_paid IS NULL, 'no_amount', 'unreadable_amount') AS reason
FROM current_payments
WHERE id NOT IN (SELECT payment_id FROM fct_payments UNION ALL SELECT payment_id FROM flagged_payments)
