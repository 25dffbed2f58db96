SELECT id, md5(concat_ws('-',
           coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(email, '_dbt_utils_surrogate_key_null_'),
           coalesce(customer_code, '_dbt_utils_surrogate_key_null_'),
           coalesce(sale, '_dbt_utils_surrogate_key_null_'),
           coalesce(sale_team, '_dbt_utils_surrogate_key_null_'))) AS customer_key
FROM crm_customers
