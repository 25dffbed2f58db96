WITH ledger AS (
  SELECT id, account_id, invoice_id, payment_id,
         strftime(_created + INTERVAL 7 HOUR, '%Y-%m-%d') AS date_id,
         strftime(_created + INTERVAL 7 HOUR, '%Y-%m') AS month,
         _created + INTERVAL 7 HOUR AS created_at,
         _updated + INTERVAL 7 HOUR AS updated_at,
         account_balance, amount,
         CASE balance_type_id WHEN 2 THEN 'promotion' WHEN 3 THEN 'referral' ELSE 'primary' END AS balance_type,
         type
  FROM balance_adjustments
), decreases AS (
  SELECT l.id AS balance_adjustment_id, a.email, l.month, l.created_at, i.service_type, i.billing_cycle,
         l.amount AS total_amount,
         CAST(CASE WHEN l.balance_type = 'primary' THEN l.amount ELSE 0 END AS DECIMAL(18,2)) AS primary_amount,
         CAST(CASE WHEN l.balance_type <> 'primary' THEN l.amount ELSE 0 END AS DECIMAL(18,2)) AS promotion_amount,
         i.id AS invoice_id
  FROM ledger l
  JOIN accounts a ON a.id = l.account_id AND a.is_test = false
  LEFT JOIN (SELECT * FROM invoices WHERE status IN ('open', 'paid')) i ON i.id = l.invoice_id
  WHERE l.type = 'decrease'
)
SELECT balance_adjustment_id, billing_cycle, email, service_type, invoice_id, created_at, total_amount AS total
FROM decreases
