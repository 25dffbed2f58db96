SELECT account_id, strftime(_created + INTERVAL 7 HOUR, '%Y-%m') AS created_month,
       strftime(_updated + INTERVAL 7 HOUR, '%Y-%m') AS landed_month,
       count(*) AS late_rows,
       CAST(sum(CASE type WHEN 'increase' THEN amount WHEN 'decrease' THEN -amount ELSE 0 END) AS DECIMAL(38,2)) AS signed_amount
FROM balance_adjustments
WHERE strftime(_updated + INTERVAL 7 HOUR, '%Y-%m') > strftime(_created + INTERVAL 7 HOUR, '%Y-%m')
GROUP BY 1, 2, 3
