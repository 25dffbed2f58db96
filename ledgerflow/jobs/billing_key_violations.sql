SELECT 'accounts' AS table_name, 'id' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM accounts WHERE id IS NULL
UNION ALL
SELECT 'accounts', 'id', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM accounts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'invoices' AS table_name, 'id' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM invoices WHERE id IS NULL
UNION ALL
SELECT 'invoices', 'id', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'invoice_lines' AS table_name, 'id' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM invoice_lines WHERE id IS NULL
UNION ALL
SELECT 'invoice_lines', 'id', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM invoice_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'bills' AS table_name, 'id' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM bills WHERE id IS NULL
UNION ALL
SELECT 'bills', 'id', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM bills WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'payments' AS table_name, 'id' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM payments WHERE id IS NULL
UNION ALL
SELECT 'payments', 'id', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'balance_adjustments' AS table_name, 'id' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM balance_adjustments WHERE id IS NULL
UNION ALL
SELECT 'balance_adjustments', 'id', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM balance_adjustments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'crm_customers' AS table_name, 'id' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM crm_customers WHERE id IS NULL
UNION ALL
SELECT 'crm_customers', 'id', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM crm_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'accounts' AS table_name, 'email' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM accounts WHERE email IS NULL
UNION ALL
SELECT 'accounts', 'email', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM accounts WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'accounts' AS table_name, 'tenant_id' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM accounts WHERE tenant_id IS NULL
UNION ALL
SELECT 'accounts', 'tenant_id', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM accounts WHERE tenant_id IS NOT NULL GROUP BY tenant_id HAVING count(*) > 1)
UNION ALL
SELECT 'crm_customers' AS table_name, 'email' AS column_name, 'null_key' AS "check", CAST(count(*) AS BIGINT) AS violations FROM crm_customers WHERE email IS NULL
UNION ALL
SELECT 'crm_customers', 'email', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM crm_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'invoices', 'account_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM invoices WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'bills', 'account_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM bills WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'balance_adjustments', 'account_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM balance_adjustments WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'monthly_snapshot_balances', 'account_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM monthly_snapshot_balances WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)
UNION ALL
SELECT 'invoice_invoice_line', 'invoice_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM invoice_invoice_line WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
UNION ALL
SELECT 'balance_adjustments', 'invoice_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM balance_adjustments WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT id FROM invoices WHERE id IS NOT NULL)
UNION ALL
SELECT 'invoice_invoice_line', 'invoice_line_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM invoice_invoice_line WHERE invoice_line_id IS NOT NULL AND invoice_line_id NOT IN (SELECT id FROM invoice_lines WHERE id IS NOT NULL)
UNION ALL
SELECT 'bill_lines', 'bill_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM bill_lines WHERE bill_id IS NOT NULL AND bill_id NOT IN (SELECT id FROM bills WHERE id IS NOT NULL)
UNION ALL
SELECT 'balance_adjustments', 'payment_id', 'orphan_reference', CAST(count(*) AS BIGINT) FROM balance_adjustments WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT id FROM payments WHERE id IS NOT NULL)
