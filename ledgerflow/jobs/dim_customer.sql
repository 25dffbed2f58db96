WITH customers AS (
  SELECT md5(concat_ws('-',
           coalesce(CAST(id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
           coalesce(email, '_dbt_utils_surrogate_key_null_'),
           coalesce(customer_code, '_dbt_utils_surrogate_key_null_'),
           coalesce(sale, '_dbt_utils_surrogate_key_null_'),
           coalesce(sale_team, '_dbt_utils_surrogate_key_null_'))) AS customer_key,
         id, email, customer_code, customer_type, sale, sale_team, is_test,
         TIMESTAMP '2025-01-01 00:00:00' AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
  FROM crm_customers
  WHERE email IS NOT NULL
    AND email IN (SELECT email FROM crm_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) = 1)
)
SELECT * FROM customers
