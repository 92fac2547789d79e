SELECT store_name, city, sum(line_total) AS total_revenue FROM sales JOIN stg_stores USING (store_id) GROUP BY ALL
