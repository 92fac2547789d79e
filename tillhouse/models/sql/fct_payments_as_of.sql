SELECT f.* REPLACE (c.customer_sk AS customer_sk)
FROM fct_payments f
JOIN stg_payments p USING (payment_id)
ASOF LEFT JOIN dim_customer c ON c.customer_id = p.customer_id AND p.paid_at >= c.valid_from
