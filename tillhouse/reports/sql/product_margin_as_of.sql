WITH sums AS (
    SELECT product_id, sum(i.quantity)::BIGINT AS units, sum(gross_revenue) AS gross_revenue,
           sum(line_total) AS net_revenue,
           sum(i.quantity::DECIMAL(20,0) * cost) AS cost_of_goods
    FROM stg_order_items i JOIN fct_sales_as_of USING (order_item_id)
    WHERE i.quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL AND cost IS NOT NULL
    GROUP BY product_id
)
SELECT *, net_revenue - cost_of_goods AS margin,
       (gross_revenue - net_revenue)::DOUBLE / nullif(gross_revenue, 0)::DOUBLE AS discount_rate,
       margin < 0 AS is_losing
FROM sums
