SELECT a.product_id, b.valid_from AS changed_at, a.price AS old_price, b.price AS new_price, a.cost AS old_cost,
       b.cost AS new_cost, a.category AS old_category, b.category AS new_category,
       (b.price - a.price)::DOUBLE / nullif(a.price, 0)::DOUBLE AS price_change_ratio
FROM dim_product a JOIN dim_product b ON a.product_id = b.product_id AND a.valid_to = b.valid_from
WHERE a.price IS DISTINCT FROM b.price OR a.cost IS DISTINCT FROM b.cost OR a.category IS DISTINCT FROM b.category
