SELECT refund_rule, flag_reason, count(payment_id) AS records, sum(amount_paid)::DECIMAL(38,2) AS total_amount
FROM (
    SELECT 'type_or_sign' AS refund_rule, * FROM flagged_payments
    UNION ALL SELECT 'type_only', * FROM flagged_payments_type_only
)
GROUP BY ALL
