SELECT md5(store_id) AS store_sk, * EXCLUDE (opened_date, created_at, updated_at) FROM stg_stores
