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
), increases AS (
  SELECT a.email, l.month, l.created_at, p.method, l.amount AS total_amount,
         CAST(CASE WHEN l.balance_type = 'primary' THEN l.amount ELSE 0 END AS DOUBLE) AS primary_amount,
         CAST(CASE WHEN l.balance_type <> 'primary' THEN l.amount ELSE 0 END AS DOUBLE) AS promotion_amount,
         p.notes
  FROM ledger l
  JOIN accounts a ON a.id = l.account_id AND a.is_test = false
  LEFT JOIN payments p ON p.id = l.payment_id
  WHERE l.type = 'increase'
)
SELECT * FROM increases ORDER BY created_at NULLS LAST
