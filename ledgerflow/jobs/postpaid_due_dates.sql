SELECT DISTINCT billing_cycle,
       make_timestamp(CAST(substr(billing_cycle, 7, 4) AS BIGINT), CAST(substr(billing_cycle, 4, 2) AS BIGINT), 20,
                      23, 59, 59) AS invoice_due
FROM invoices WHERE billing_cycle IS NOT NULL
