-- Days without stock belong to one period if the same day with stock comes next.
SELECT product_id, store_id, min(snapshot_date) AS ran_out_on, restocked_on,
       (restocked_on - min(snapshot_date))::INT AS days_out
FROM (
    SELECT *, min(IF(running_on_hand > 0, snapshot_date, NULL))
        OVER (PARTITION BY product_id, store_id ORDER BY snapshot_date DESC) AS restocked_on
    FROM inventory_running
)
WHERE running_on_hand <= 0
GROUP BY product_id, store_id, restocked_on
