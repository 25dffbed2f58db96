WITH v4_rollup AS (
  SELECT i.billing_cycle, i.account_id, l.product_name AS service_type, i.id AS invoice_id, i.status, i.is_trial,
         CAST(sum(l.subtotal) AS DECIMAL(38,2)) AS subtotal, CAST(sum(l.total) AS DECIMAL(38,2)) AS total
  FROM invoices i
  JOIN invoice_invoice_line b ON b.invoice_id = i.id
  JOIN invoice_lines l ON l.id = b.invoice_line_id
  WHERE i.billing_version LIKE '4%' AND i.billing_cycle IS NOT NULL
    AND CAST(strptime(i.billing_cycle, '%d-%m-%Y') AS DATE) >= DATE '2023-02-01'
  GROUP BY i.billing_cycle, i.account_id, l.product_name, i.id, i.status, i.is_trial
), v4_invoices AS (
  SELECT * FROM v4_rollup
  WHERE billing_cycle IS NOT NULL AND billing_cycle <> '' AND account_id IS NOT NULL
    AND service_type IS NOT NULL AND service_type <> '' AND invoice_id IS NOT NULL
), v3 AS (
  SELECT billing_cycle, account_id, service_type,
    CAST(0 AS DECIMAL(38,2)) AS usage_open,
    CAST(sum(CASE WHEN status = 'open' THEN total ELSE 0 END) AS DECIMAL(38,2)) AS total_open,
    CAST(sum(CASE WHEN status = 'paid' THEN total ELSE 0 END) AS DECIMAL(38,2)) AS total_paid,
    CAST(sum(subtotal) AS DECIMAL(38,2)) AS subtotal,
    CAST(sum(total) AS DECIMAL(38,2)) AS total,
    CAST(sum(subtotal) - sum(total) AS DECIMAL(38,2)) AS discount
  FROM invoices
  WHERE status IN ('open', 'paid') AND is_trial IS NOT TRUE AND (billing_version LIKE '3%' OR billing_version IS NULL)
  GROUP BY billing_cycle, account_id, service_type
),
services(service_id, name) AS (VALUES (1, 'cloud_server'), (2, 'dbaas'), (3, 'container_registry'),
  (4, 'kubernetes_engine'), (5, 'api_gateway'), (6, 'ddos'), (7, 'vod'), (8, 'kas'), (9, 'app_engine'),
  (10, 'lms'), (11, 'traffic_manager')),
ubills AS (
  SELECT b.id, b.billing_cycle, b.account_id, s.name AS service_type, b.total
  FROM bills b JOIN services s ON s.service_id = b.service_id
  WHERE b.bill_type = 'usage' AND b.status IN ('active', 'closed')
),
bill_side AS (
  SELECT billing_cycle, account_id, service_type, sum(total) AS bill_total FROM ubills
  GROUP BY billing_cycle, account_id, service_type
),
line_side AS (
  SELECT u.billing_cycle, u.account_id, u.service_type, sum(l.subtotal) AS ls, sum(l.total) AS lt
  FROM ubills u JOIN bill_lines l ON l.bill_id = u.id
  GROUP BY u.billing_cycle, u.account_id, u.service_type
),
inv_side AS (
  SELECT billing_cycle, account_id, service_type,
    sum(CASE WHEN status = 'open' THEN total END) AS open_amt,
    sum(CASE WHEN status = 'paid' THEN total END) AS paid_amt
  FROM v4_invoices WHERE status IN ('open', 'paid') AND is_trial IS NOT TRUE
  GROUP BY billing_cycle, account_id, service_type
),
v4 AS (
  SELECT b.billing_cycle, b.account_id, b.service_type,
    CAST(coalesce(b.bill_total, 0) - coalesce(i.open_amt, 0) AS DECIMAL(38,2)) AS usage_open,
    CAST(coalesce(i.open_amt, 0) AS DECIMAL(38,2)) AS total_open,
    CAST(coalesce(i.paid_amt, 0) AS DECIMAL(38,2)) AS total_paid,
    CAST(coalesce(l.ls, 0) AS DECIMAL(38,2)) AS subtotal,
    CAST(coalesce(l.lt, 0) AS DECIMAL(38,2)) AS total,
    CAST(coalesce(l.ls, 0) - coalesce(l.lt, 0) AS DECIMAL(38,2)) AS discount
  FROM bill_side b
  LEFT JOIN line_side l ON l.billing_cycle IS NOT DISTINCT FROM b.billing_cycle
       AND l.account_id IS NOT DISTINCT FROM b.account_id AND l.service_type IS NOT DISTINCT FROM b.service_type
  LEFT JOIN inv_side i ON i.billing_cycle = b.billing_cycle AND i.account_id = b.account_id
       AND i.service_type = b.service_type
),
usages AS (
  SELECT billing_cycle, account_id, service_type,
    CAST(sum(usage_open) AS DECIMAL(38,2)) AS usage_open, CAST(sum(total_open) AS DECIMAL(38,2)) AS total_open,
    CAST(sum(total_paid) AS DECIMAL(38,2)) AS total_paid, CAST(sum(subtotal) AS DECIMAL(38,2)) AS subtotal,
    CAST(sum(total) AS DECIMAL(38,2)) AS total, CAST(sum(discount) AS DECIMAL(38,2)) AS discount
  FROM (SELECT * FROM v3 UNION ALL SELECT * FROM v4) u
  GROUP BY billing_cycle, account_id, service_type
),
calendar AS (
  SELECT '01-' || strftime(m, '%m-%Y') AS billing_cycle_key, strftime(m, '%Y-%m') AS month
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2036-01-01', INTERVAL 1 MONTH) t(m)
),
series AS (
  SELECT u.account_id, u.service_type, u.billing_cycle, c.month AS billing_month, u.total AS total_in_cycle,
         u.subtotal AS subtotal_in_cycle,
         CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(u.total) OVER w END AS previous_total,
         CASE WHEN row_number() OVER w = 1 THEN 0 ELSE lag(u.subtotal) OVER w END AS previous_subtotal
  FROM usages u JOIN calendar c ON c.billing_cycle_key = u.billing_cycle
  WINDOW w AS (PARTITION BY u.account_id, u.service_type ORDER BY c.month)
)
SELECT account_id, service_type, billing_cycle, billing_month, total_in_cycle,
       CAST(previous_total AS DECIMAL(38,2)) AS previous_total,
       CAST(total_in_cycle - previous_total AS DECIMAL(38,2)) AS growth_amount_total,
       subtotal_in_cycle, CAST(previous_subtotal AS DECIMAL(38,2)) AS previous_subtotal,
       CAST(subtotal_in_cycle - previous_subtotal AS DECIMAL(38,2)) AS growth_amount_subtotal
FROM series
