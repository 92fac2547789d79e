SELECT id AS order_item_id, order_id, product_id, @count(i.quantity) AS quantity,
       @money(i.unit_price) AS unit_price, @percent(i.discount_pct) AS discount_pct, @money(i.line_total) AS line_total,
       (@money(i.unit_price)::DECIMAL(23,2) * @count(i.quantity))::DECIMAL(23,2) AS gross_revenue,
       @money(i.line_total) AS net_revenue, @time(i.created_at) AS created_at, @time(i.updated_at) AS updated_at
FROM current_order_items i
