SELECT payment_method AS method_name, count(*) AS transactions, sum(amount_paid) AS total_amount
FROM stg_payments
WHERE amount_paid > 0 AND NOT is_refund AND payment_method IS NOT NULL
GROUP BY ALL
