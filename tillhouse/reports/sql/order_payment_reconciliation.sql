WITH lines AS (
    SELECT order_id, sum(line_total) AS net FROM stg_order_items GROUP BY order_id
), money AS (
    SELECT order_id, sum(amount_paid) FILTER (NOT is_refund) AS taken, sum(abs(amount_paid)) FILTER (is_refund) AS given
    FROM stg_payments GROUP BY order_id
)
SELECT order_id, total_amount, coalesce(net, 0) AS lines_net,
       lines_net - coalesce(discount_amount, 0) - total_amount AS lines_gap,
       coalesce(taken, 0) AS paid, coalesce(given, 0) AS refunded, total_amount - paid AS balance,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN total_amount IS NULL THEN 'no_total'
            WHEN balance = 0 THEN 'settled'
            WHEN paid = 0 THEN 'unpaid' WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM stg_orders o FULL JOIN lines USING (order_id) FULL JOIN money USING (order_id)
WHERE order_id IS NOT NULL
