WITH flow AS (
    SELECT movement_date::DATE AS day, product_id, store_id,
           coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS quantity_in,
           coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS quantity_out,
           sum(quantity)::BIGINT AS quantity_on_hand, '_dbt_utils_surrogate_key_null_' AS absent
    FROM stg_inventory_movements GROUP BY ALL
)
SELECT md5(concat_ws('-', coalesce(day::VARCHAR, absent), coalesce(product_id, absent), coalesce(store_id, absent)))
           AS inventory_sk,
       strftime(day, '%Y%m%d')::INT AS snapshot_date_sk,
       (SELECT product_sk FROM dim_product WHERE product_id = f.product_id AND is_current) AS product_sk,
       (SELECT store_sk FROM dim_store WHERE store_id = f.store_id) AS store_sk,
       quantity_in, quantity_out, quantity_on_hand
FROM flow f
