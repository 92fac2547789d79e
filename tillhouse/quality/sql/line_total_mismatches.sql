SELECT order_item_id, order_id, line_total,
       round(gross_revenue * (100 - coalesce(discount_pct, 0)) * 0.01, 2)::DECIMAL(38,2) AS expected_total,
       line_total - expected_total AS difference,
       CASE WHEN line_total < 0 THEN 'negative' WHEN difference < 0 THEN 'too_low' ELSE 'too_high' END AS issue
FROM stg_order_items
WHERE line_total < 0 OR abs(difference) > 0.01
