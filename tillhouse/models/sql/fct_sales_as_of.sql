SELECT order_item_id, sale_time, customer_sk, c.valid_from AS customer_valid_from, segment,
       product_sk, p.valid_from AS product_valid_from, category, price, cost, quantity, net_revenue
FROM sales s
ASOF LEFT JOIN dim_customer c ON c.customer_id = s.customer_id AND s.sale_time >= c.valid_from
ASOF LEFT JOIN dim_product p ON p.product_id = s.product_id AND s.sale_time >= p.valid_from
