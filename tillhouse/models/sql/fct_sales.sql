SELECT md5(order_item_id) AS sales_sk, order_item_id, order_id, strftime(sale_time, '%Y%m%d')::INT AS date_sk,
       (SELECT customer_sk FROM dim_customer WHERE customer_id = s.customer_id AND is_current) AS customer_sk,
       (SELECT product_sk FROM dim_product WHERE product_id = s.product_id AND is_current) AS product_sk,
       (SELECT store_sk FROM dim_store WHERE store_id = s.store_id) AS store_sk,
       (SELECT employee_sk FROM dim_employee WHERE employee_id = s.employee_id) AS employee_sk,
       quantity, unit_price, discount_amount, gross_revenue, net_revenue
FROM sales s
