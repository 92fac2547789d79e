SELECT sale_time::DATE AS sale_date, store_id, count(*) AS lines, coalesce(sum(line_total), 0) AS revenue
FROM sales
WHERE sale_time IS NOT NULL
GROUP BY ALL
