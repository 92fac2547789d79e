SELECT DISTINCT md5(coalesce(payment_method, '_dbt_utils_surrogate_key_null_')) AS payment_method_sk,
       payment_method AS method_name
FROM stg_payments
