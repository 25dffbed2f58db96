SELECT DISTINCT billing_cycle, CAST(strptime(billing_cycle, '%d-%m-%Y') AS DATE) AS cycle_date
FROM invoices
WHERE billing_version LIKE '4%' AND billing_cycle IS NOT NULL
  AND CAST(strptime(billing_cycle, '%d-%m-%Y') AS DATE) >= DATE '2023-02-01'
ORDER BY cycle_date DESC
