SELECT order_id, o.customer_id, ordered_at, v.customer_sk IS NOT NULL AS has_version, v.city AS city_at_purchase,
       c.city AS current_city, v.city <> c.city AS has_moved
FROM stg_orders o
ASOF LEFT JOIN dim_customer v ON v.customer_id = o.customer_id AND o.ordered_at >= v.valid_from
LEFT JOIN dim_customer c ON c.customer_id = o.customer_id AND c.is_current
