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
),
new_history AS (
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
),
ledger AS (
  SELECT id, account_id, invoice_id, payment_id,
         strftime(_created + INTERVAL 7 HOUR, '%Y-%m-%d') AS date_id,
         strftime(_created + INTERVAL 7 HOUR, '%Y-%m') AS month,
         _created + INTERVAL 7 HOUR AS created_at,
         _updated + INTERVAL 7 HOUR AS updated_at,
         account_balance, amount,
         CASE balance_type_id WHEN 2 THEN 'promotion' WHEN 3 THEN 'referral' ELSE 'primary' END AS balance_type,
         type
  FROM balance_adjustments
), snaps AS (
  SELECT account_id, month, primary_balance, promotion_balance
  FROM new_history WHERE valid_to IS NULL
  QUALIFY row_number() OVER (PARTITION BY account_id, month
    ORDER BY valid_from DESC, primary_balance DESC NULLS LAST, promotion_balance DESC NULLS LAST) = 1
),
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM snaps),
moves AS (
  SELECT account_id, month,
    coalesce(sum(CASE WHEN type = 'increase' AND balance_type = 'primary' THEN amount END), 0) AS pi,
    coalesce(sum(CASE WHEN type = 'increase' AND balance_type <> 'primary' THEN amount END), 0) AS qi,
    coalesce(sum(CASE WHEN type = 'decrease' AND balance_type = 'primary' THEN amount END), 0) AS pd,
    coalesce(sum(CASE WHEN type = 'decrease' AND balance_type <> 'primary' THEN amount END), 0) AS qd
  FROM ledger WHERE type IN ('increase', 'decrease') GROUP BY account_id, month
),
statement AS (
  SELECT CAST(m.account_id AS VARCHAR) || m.month AS report_key, a.email, m.month,
    CAST(coalesce(s0.primary_balance, 0) AS DECIMAL(38,2)) AS primary_balance_start,
    CAST(coalesce(s0.promotion_balance, 0) AS DECIMAL(38,2)) AS promotion_balance_start,
    CAST(m.pi AS DECIMAL(38,2)) AS primary_amount_increased,
    CAST(m.qi AS DECIMAL(38,2)) AS promotion_amount_increased,
    CAST(m.pd AS DECIMAL(38,2)) AS primary_amount_decreased,
    CAST(m.qd AS DECIMAL(38,2)) AS promotion_amount_decreased,
    CAST(coalesce(s1.primary_balance, 0) AS DECIMAL(38,2)) AS primary_balance_end,
    CAST(coalesce(s1.promotion_balance, 0) AS DECIMAL(38,2)) AS promotion_balance_end,
    CAST(coalesce(s0.primary_balance, 0) + m.pi - m.pd AS DECIMAL(38,2)) AS primary_balance_recalculated,
    CAST(coalesce(s0.promotion_balance, 0) + m.qi - m.qd AS DECIMAL(38,2)) AS promotion_balance_recalculated
  FROM moves m
  JOIN accounts a ON a.id = m.account_id AND a.is_test = false
  CROSS JOIN bounds b
  LEFT JOIN snaps s0 ON s0.account_id = m.account_id
       AND s0.month = strftime(strptime(m.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
  LEFT JOIN snaps s1 ON s1.account_id = m.account_id AND s1.month = m.month
  WHERE m.month > b.lo AND m.month <= b.hi
)
SELECT * FROM statement WHERE month = '2024-12'
