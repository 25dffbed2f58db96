WITH first_cycle AS (
  SELECT account_id, coalesce(billing_cycle, '01-' || strftime(_created + INTERVAL 7 HOUR, '%m-%Y')) AS first_cycle
  FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _created NULLS LAST, id) AS rn
    FROM invoices
    WHERE status IN ('open', 'paid') AND is_trial IS NOT TRUE AND account_id IS NOT NULL
  ) WHERE rn = 1
),
sale_accounts AS (
  SELECT a.id, a.email, a.tenant_id, a.payment_type, f.first_cycle, a.is_test
  FROM accounts a LEFT JOIN first_cycle f ON f.account_id = a.id
)
SELECT * FROM first_cycle
