SELECT a.city AS from_city, b.city AS to_city, count(*) AS moves, count(DISTINCT a.customer_id) AS customers,
       min(b.valid_from) AS first_move_at, max(b.valid_from) AS last_move_at
FROM dim_customer a JOIN dim_customer b ON a.customer_id = b.customer_id AND a.valid_to = b.valid_from
WHERE a.city <> b.city
GROUP BY ALL
