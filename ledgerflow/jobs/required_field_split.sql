WITH v4_rollup AS (
  SELECT i.billing_cycle, i.account_id, l.product_name AS service_type, i.id AS invoice_id, i.status, i.is_trial,
         CAST(sum(l.subtotal) AS DECIMAL(38,2)) AS subtotal, CAST(sum(l.total) AS DECIMAL(38,2)) AS total
  FROM invoices i
  JOIN invoice_invoice_line b ON b.invoice_id = i.id
  JOIN invoice_lines l ON l.id = b.invoice_line_id
  WHERE i.billing_version LIKE '4%' AND i.billing_cycle IS NOT NULL
    AND CAST(strptime(i.billing_cycle, '%d-%m-%Y') AS DATE) >= DATE '2023-02-01'
  GROUP BY i.billing_cycle, i.account_id, l.product_name, i.id, i.status, i.is_trial
)
SELECT billing_cycle, account_id, service_type, invoice_id,
       list_filter([CASE WHEN billing_cycle IS NULL OR billing_cycle = '' THEN 'billing_cycle' END,
                    CASE WHEN account_id IS NULL THEN 'account_id' END,
                    CASE WHEN service_type IS NULL OR service_type = '' THEN 'service_type' END,
                    CASE WHEN invoice_id IS NULL THEN 'invoice_id' END], lambda x: x IS NOT NULL) AS missing_fields
FROM v4_rollup
