WITH cents AS (
    SELECT order_item_id, order_id, net_revenue,
           (100 * coalesce(discount_amount, 0))::HUGEINT AS discount,
           IF(max(net_revenue) OVER (PARTITION BY order_id) > 0, 100 * IF(net_revenue > 0, net_revenue, 0), 1)::HUGEINT
               AS weight
    FROM sales
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS so_far,
           sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM cents
)
SELECT order_item_id, order_id, net_revenue,
       ((discount * so_far // whole - discount * (so_far - weight) // whole)::BIGINT * 0.01)::DECIMAL(12,2)
           AS allocated_discount,
       net_revenue - allocated_discount AS revenue_after_discount
FROM running
