-- every account in every month, which the job avoids
WITH usages AS ({{fact_usages}}),
observed AS (
  SELECT u.account_id, strptime(u.billing_cycle, '%d-%m-%Y') AS month, coalesce(sum(u.total), 0) AS total
  FROM usages u JOIN accounts a ON a.id = u.account_id AND a.is_test IS NOT TRUE
  WHERE u.billing_cycle IS NOT NULL GROUP BY ALL
),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM observed),
grid AS (
  SELECT account_id, month, coalesce(o.total, 0) AS total
  FROM months CROSS JOIN (SELECT DISTINCT account_id FROM observed) LEFT JOIN observed o USING (account_id, month)
),
steps AS (
  SELECT month, total, coalesce(lag(total) OVER w, 0) AS before,
         coalesce(bool_or(total != 0) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS known
  FROM grid WINDOW w AS (PARTITION BY account_id ORDER BY month)
),
kinds AS (
  SELECT *, CASE WHEN total = before THEN 'same' WHEN total = 0 THEN 'lost' WHEN before = 0 AND known THEN 'returning'
                 WHEN before = 0 THEN 'new' WHEN total > before THEN 'expansion' ELSE 'contraction' END AS kind
  FROM steps
)
SELECT strftime(month, '01-%m-%Y') AS billing_cycle, CAST(sum(before) AS DECIMAL(38,2)) AS opening_total,
       CAST(coalesce(sum(total - before) FILTER (kind = 'new'), 0) AS DECIMAL(38,2)) AS new_total,
       CAST(coalesce(sum(total - before) FILTER (kind = 'returning'), 0) AS DECIMAL(38,2)) AS returning_total,
       CAST(coalesce(sum(total - before) FILTER (kind = 'expansion'), 0) AS DECIMAL(38,2)) AS expansion_total,
       CAST(coalesce(sum(total - before) FILTER (kind = 'contraction'), 0) AS DECIMAL(38,2)) AS contraction_total,
       CAST(coalesce(sum(total - before) FILTER (kind = 'lost'), 0) AS DECIMAL(38,2)) AS lost_total,
       CAST(sum(total) AS DECIMAL(38,2)) AS closing_total,
       count(*) FILTER (kind = 'new') AS new_accounts, count(*) FILTER (kind = 'lost') AS lost_accounts
FROM kinds GROUP BY month
