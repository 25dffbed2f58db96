WITH created AS (
  SELECT DISTINCT CAST(_created + INTERVAL 7 HOUR AS DATE) AS c FROM invoices WHERE _created IS NOT NULL
),
holidays(h) AS (VALUES (DATE '2023-05-01'), (DATE '2023-05-02'), (DATE '2023-05-03'), (DATE '2023-09-01'),
  (DATE '2023-09-04'), (DATE '2024-01-01'), (DATE '2024-02-08'), (DATE '2024-02-09'), (DATE '2024-02-12'),
  (DATE '2024-02-13'), (DATE '2024-02-14'), (DATE '2024-04-18'), (DATE '2024-04-30'), (DATE '2024-05-01'),
  (DATE '2024-09-02'), (DATE '2024-09-03'), (DATE '2025-01-01')),
following AS (
  SELECT c, CAST(c + to_days(CAST(k AS INTEGER)) AS DATE) AS d FROM created, range(1, 90) t(k)
),
working AS (
  SELECT c, d, row_number() OVER (PARTITION BY c ORDER BY d) AS n
  FROM following WHERE dayofweek(d) BETWEEN 1 AND 5 AND d NOT IN (SELECT h FROM holidays)
)
SELECT created.c AS invoice_created,
       CASE WHEN day(created.c) <= 5 THEN make_timestamp(year(created.c), month(created.c), 20, 23, 59, 59)
            ELSE make_timestamp(year(w.d), month(w.d), day(w.d), 23, 59, 59) END AS invoice_due
FROM created LEFT JOIN working w ON w.c = created.c AND w.n = 15
