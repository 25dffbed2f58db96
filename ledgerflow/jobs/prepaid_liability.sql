-- every top-up beside all charges of its wallet and all earlier top-ups
WITH ledger AS (
  SELECT b.id, b.account_id, a.email, b.type, b.amount, b._created + INTERVAL 7 HOUR AS created_at,
         CASE b.balance_type_id WHEN 2 THEN 'promotion' WHEN 3 THEN 'referral' ELSE 'primary' END AS balance_type
  FROM balance_adjustments b JOIN accounts a ON a.id = b.account_id AND a.is_test IS FALSE
  WHERE b._created < TIMESTAMP '2024-12-31 17:00:00' AND b.amount > 0
),
running AS (
  SELECT *, sum(CASE WHEN type = 'increase' THEN amount ELSE 0 END) OVER (
              PARTITION BY account_id, balance_type ORDER BY created_at, id) AS topped_up,
            sum(CASE WHEN type = 'decrease' THEN amount ELSE 0 END) OVER (PARTITION BY account_id, balance_type) AS charged
  FROM ledger
)
SELECT id AS balance_adjustment_id, account_id, email, balance_type, created_at, amount,
       CAST(least(amount, topped_up - charged) AS DECIMAL(38,2)) AS unspent
FROM running WHERE type = 'increase' AND topped_up > charged
