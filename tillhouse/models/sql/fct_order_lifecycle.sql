SELECT f.* REPLACE (
    IF(status = 'pending', created_at, NULL) AS pending_at,
    IF(status SIMILAR TO 'paid|shipped|delivered', updated_at, NULL) AS paid_at,
    IF(status SIMILAR TO 'shipped|delivered', updated_at, NULL) AS shipped_at,
    IF(status = 'delivered', updated_at, NULL) AS delivered_at,
    IF(status = 'cancelled', updated_at, NULL) AS cancelled_at,
    IF(status SIMILAR TO 'shipped|delivered' AND updated_at IS NOT NULL, 0, NULL) AS days_to_ship,
    IF(status = 'delivered' AND updated_at IS NOT NULL, 0, NULL) AS days_to_deliver
)
FROM fct_order_lifecycle_events f JOIN stg_orders USING (order_id)
