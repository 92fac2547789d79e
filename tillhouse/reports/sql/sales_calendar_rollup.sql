WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY order_id) = 1 AS is_first
    FROM sales SEMI JOIN stg_stores USING (store_id) WHERE ordered_at IS NOT NULL
), periods AS (
    SELECT *, unnest([strftime(ordered_at, '%Y-%m'), strftime(ordered_at, '%Y-Q') || quarter(ordered_at),
                      strftime(ordered_at, '%Y'), 'all']) AS period
    FROM lines
)
SELECT period, store_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(gross_revenue), 0) AS gross_revenue, coalesce(sum(net_revenue), 0) AS net_revenue,
       coalesce(sum(discount_amount) FILTER (is_first), 0) AS order_discounts
FROM periods
GROUP BY period, ROLLUP (store_id)
