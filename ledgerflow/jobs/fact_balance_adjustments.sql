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
)
SELECT * FROM ledger
