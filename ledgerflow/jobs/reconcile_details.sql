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
), snaps AS (
  SELECT account_id, month, primary_balance, promotion_balance
  FROM monthly_snapshot_balances WHERE valid_to IS NULL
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
), st AS (
  SELECT email, month, sum(primary_amount_increased) AS spi, sum(primary_amount_decreased) AS spd,
         sum(promotion_amount_increased) AS sqi, sum(promotion_amount_decreased) AS sqd
  FROM statement GROUP BY email, month
),
inc AS (SELECT email, month, sum(CAST(primary_amount AS DECIMAL(18,2))) AS p, sum(CAST(promotion_amount AS DECIMAL(18,2))) AS q
        FROM increases GROUP BY email, month),
dec AS (SELECT email, month, sum(primary_amount) AS p, sum(promotion_amount) AS q FROM decreases GROUP BY email, month),
cmp AS (
  SELECT st.email, st.month,
    CAST(spi AS DECIMAL(38,2)) AS statement_primary_increased, CAST(spd AS DECIMAL(38,2)) AS statement_primary_decreased,
    CAST(sqi AS DECIMAL(38,2)) AS statement_promotion_increased, CAST(sqd AS DECIMAL(38,2)) AS statement_promotion_decreased,
    CAST(coalesce(inc.p, 0) AS DECIMAL(38,2)) AS detail_primary_increased,
    CAST(coalesce(dec.p, 0) AS DECIMAL(38,2)) AS detail_primary_decreased,
    CAST(coalesce(inc.q, 0) AS DECIMAL(38,2)) AS detail_promotion_increased,
    CAST(coalesce(dec.q, 0) AS DECIMAL(38,2)) AS detail_promotion_decreased,
    CAST(abs(spi - coalesce(inc.p, 0)) AS DECIMAL(38,2)) AS difference_primary_increased,
    CAST(abs(spd - coalesce(dec.p, 0)) AS DECIMAL(38,2)) AS difference_primary_decreased,
    CAST(abs(sqi - coalesce(inc.q, 0)) AS DECIMAL(38,2)) AS difference_promotion_increased,
    CAST(abs(sqd - coalesce(dec.q, 0)) AS DECIMAL(38,2)) AS difference_promotion_decreased
  FROM st
  LEFT JOIN inc ON inc.email IS NOT DISTINCT FROM st.email AND inc.month = st.month
  LEFT JOIN dec ON dec.email IS NOT DISTINCT FROM st.email AND dec.month = st.month
),
details AS (
  SELECT * FROM cmp WHERE difference_primary_increased > 0.1 OR difference_primary_decreased > 0.1
     OR difference_promotion_increased > 0.1 OR difference_promotion_decreased > 0.1
),
balances AS (
  SELECT * FROM statement
  WHERE abs(primary_balance_recalculated - primary_balance_end) > 0.1
     OR abs(promotion_balance_recalculated - promotion_balance_end) > 0.1
)
SELECT * FROM details
