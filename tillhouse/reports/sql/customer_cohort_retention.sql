WITH dated AS (
    SELECT customer_id, coalesce(line_total, 0) AS amount, date_trunc('month', ordered_at)::DATE AS sale_month,
           min(date_trunc('month', ordered_at)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, sum(amount)::DECIMAL(38,2) AS revenue
    FROM dated GROUP BY 1, 2
)
SELECT cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size AS value_per_customer
FROM cells JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1) USING (cohort_month)
