SELECT id AS order_id, record_no, customer_id, store_id, status, @money(total_amount) AS total_amount,
       @time(ordered_at) AS ordered_at, @time(updated_at) AS updated_at
FROM current_orders
