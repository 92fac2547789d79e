WITH weeks AS (
    SELECT date_trunc('week', coalesce(paid_at, created_at))::DATE AS week_start, count(*) AS payments,
           count(*) FILTER (amount_paid = 0) AS flagged
    FROM stg_payments WHERE week_start IS NOT NULL GROUP BY ALL
)
SELECT w.*, w.flagged::DOUBLE / w.payments AS flagged_share, w.flagged - p.flagged AS flagged_change
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7
