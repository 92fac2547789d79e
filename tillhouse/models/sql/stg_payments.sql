SELECT id AS payment_id, order_id, customer_id, payment_method_id AS payment_method,
       @money(p.amount_paid) AS amount_paid, currency, status, payment_type,
       (contains(lower(payment_type), 'refund') OR @money(p.amount_paid) < 0) IS TRUE AS is_refund,
       @time(paid_at) AS paid_at, @time(created_at) AS created_at, @time(updated_at) AS updated_at
FROM current_payments p
