SELECT md5(product_id || '-' || scd_id) AS product_sk, product_id, product_name, category, sub_category, brand,
       supplier,
       price, cost, is_deleted, valid_from, valid_to, valid_to IS NULL AS is_current
FROM snapshot_products
