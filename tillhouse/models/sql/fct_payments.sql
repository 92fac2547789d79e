SELECT md5(payment_id) AS payment_sk, payment_id, order_id, strftime(paid_at, '%Y%m%d')::INT AS date_sk,
       (SELECT customer_sk FROM dim_customer WHERE customer_id = p.customer_id AND is_current) AS customer_sk,
       (SELECT store_sk FROM stg_orders JOIN dim_store USING (store_id) WHERE order_id = p.order_id) AS store_sk,
       md5(payment_method) AS payment_method_sk, amount_paid, is_refund
FROM stg_payments p
WHERE amount_paid <> 0
