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
), requests AS (
  SELECT s.id AS account_id, r.billing_cycle, r.month, r.due_date + INTERVAL 7 HOUR AS due_date,
         r.balance, r.primary_balance, r.promotion_balance, r.topup, r.this_month_debt, r.other_month_debt
  FROM payment_requests r
  JOIN sale_accounts s ON s.tenant_id = r.tenant_id
  LEFT JOIN (SELECT email, min(date) AS wl_date FROM whitelist_users GROUP BY email) w ON w.email = s.email
  WHERE s.email IS NULL OR s.email NOT IN (SELECT email FROM whitelist_users WHERE email IS NOT NULL)
     OR (w.wl_date IS NOT NULL AND r.due_date + INTERVAL 7 HOUR < w.wl_date)
)
SELECT * FROM requests
