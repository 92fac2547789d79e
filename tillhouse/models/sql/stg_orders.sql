SELECT id AS order_id, customer_id, store_id, employee_id, status, discount_code,
       @money(discount_amount) AS discount_amount, @money(total_amount) AS total_amount,
       @time(ordered_at) AS ordered_at, @time(paid_at) AS paid_at, @time(shipped_at) AS shipped_at,
       @time(delivered_at) AS delivered_at, @time(cancelled_at) AS cancelled_at,
       @time(created_at) AS created_at, @time(updated_at) AS updated_at
FROM current_orders
