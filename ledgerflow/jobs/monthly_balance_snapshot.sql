WITH live AS (
  SELECT account_id, balance_type_id,
         sum(CASE type WHEN 'increase' THEN amount WHEN 'decrease' THEN -amount ELSE 0 END) AS amount
  FROM balance_adjustments WHERE _updated < TIMESTAMP '2024-12-31 17:00:00'
  GROUP BY account_id, balance_type_id
),
snap AS (
  SELECT CAST(account_id AS VARCHAR) || '2025-01' AS balance_snapshot_id, account_id, '2024-12' AS month,
         CAST(sum(CASE WHEN balance_type_id = 1 THEN amount END) AS DECIMAL(38,2)) AS primary_balance,
         CAST(sum(CASE WHEN balance_type_id IN (2, 3) THEN amount END) AS DECIMAL(38,2)) AS promotion_balance
  FROM live GROUP BY account_id
),
hist AS (
  SELECT balance_snapshot_id, account_id, month, CAST(primary_balance AS DECIMAL(38,2)) AS primary_balance,
         CAST(promotion_balance AS DECIMAL(38,2)) AS promotion_balance, valid_from, valid_to
  FROM monthly_snapshot_balances
),
open_h AS (SELECT * FROM hist WHERE valid_to IS NULL),
changed AS (
  SELECT o.balance_snapshot_id FROM open_h o JOIN snap s USING (balance_snapshot_id)
  WHERE o.primary_balance IS DISTINCT FROM s.primary_balance OR o.promotion_balance IS DISTINCT FROM s.promotion_balance
)
SELECT * FROM hist WHERE valid_to IS NOT NULL
UNION ALL
SELECT balance_snapshot_id, account_id, month, primary_balance, promotion_balance, valid_from,
       CASE WHEN balance_snapshot_id IN (SELECT balance_snapshot_id FROM changed)
            THEN TIMESTAMP '2024-12-31 17:00:00' END
FROM open_h
UNION ALL
SELECT balance_snapshot_id, account_id, month, primary_balance, promotion_balance,
       TIMESTAMP '2024-12-31 17:00:00', CAST(NULL AS TIMESTAMP)
FROM snap
WHERE balance_snapshot_id NOT IN (SELECT balance_snapshot_id FROM open_h)
   OR balance_snapshot_id IN (SELECT balance_snapshot_id FROM changed)
