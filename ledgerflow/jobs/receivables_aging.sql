WITH postpaid AS ({{postpaid_due_dates}}),
prepaid AS ({{prepaid_due_dates}}),
open_invoices AS (
  SELECT a.id AS account_id, a.email, a.payment_type, i.total,
         date_diff('day', CAST(CASE a.payment_type WHEN 'postpaid' THEN po.invoice_due WHEN 'prepaid' THEN pr.invoice_due END AS DATE),
                   DATE '2025-01-01') AS late
  FROM invoices i JOIN accounts a ON a.id = i.account_id AND a.is_test IS NOT TRUE
  LEFT JOIN postpaid po ON po.billing_cycle = i.billing_cycle
  LEFT JOIN prepaid pr ON pr.invoice_created = CAST(i._created + INTERVAL 7 HOUR AS DATE)
  WHERE i.status = 'open' AND i.is_trial IS NOT TRUE
)
SELECT account_id, email, payment_type, count(*) AS open_invoices,
       CAST(coalesce(sum(total) FILTER (late <= 0), 0) AS DECIMAL(38,2)) AS not_due,
       CAST(coalesce(sum(total) FILTER (late BETWEEN 1 AND 30), 0) AS DECIMAL(38,2)) AS late_1_30,
       CAST(coalesce(sum(total) FILTER (late BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS late_31_60,
       CAST(coalesce(sum(total) FILTER (late BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS late_61_90,
       CAST(coalesce(sum(total) FILTER (late > 90), 0) AS DECIMAL(38,2)) AS late_over_90,
       CAST(coalesce(sum(total) FILTER (late IS NULL), 0) AS DECIMAL(38,2)) AS no_due_date
FROM open_invoices GROUP BY account_id, email, payment_type
