SELECT md5(order_id) AS lifecycle_sk, order_id, strftime(created_at, '%Y%m%d')::INT AS order_date_sk,
       (SELECT customer_sk FROM dim_customer WHERE customer_id = o.customer_id AND is_current) AS customer_sk,
       (SELECT store_sk FROM dim_store WHERE store_id = o.store_id) AS store_sk,
       (SELECT employee_sk FROM dim_employee WHERE employee_id = o.employee_id) AS employee_sk,
       created_at AS pending_at, paid_at, shipped_at, delivered_at, cancelled_at, status AS current_status,
       ((epoch_us(shipped_at) - epoch_us(paid_at)) // 86400000000)::INT AS days_to_ship,
       ((epoch_us(delivered_at) - epoch_us(shipped_at)) // 86400000000)::INT AS days_to_deliver
FROM stg_orders o
