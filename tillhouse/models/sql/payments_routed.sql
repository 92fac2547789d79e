SELECT payment_id, p.order_id, p.amount_paid, c.amount_paid AS raw_amount, is_refund,
       CASE p.amount_paid = 0 WHEN true THEN 'flagged' WHEN false THEN 'valid' ELSE 'unrouted' END AS route
FROM stg_payments p JOIN current_payments c ON c.id = p.payment_id
