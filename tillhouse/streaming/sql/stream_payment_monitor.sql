SELECT date_trunc('week', run_date)::DATE AS week_start, count(*) FILTER (amount <> 0) AS valid,
       count(*) FILTER (amount = 0) AS flagged, count(*) FILTER (amount IS NULL) AS unrouted
FROM (SELECT DISTINCT record_no, run_date, @money(amount_paid) AS amount FROM erp_payments)
GROUP BY week_start
