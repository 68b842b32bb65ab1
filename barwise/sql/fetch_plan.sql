WITH days AS (
  SELECT symbol, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL),
       generate_series(DATE '2024-12-31', DATE '2026-12-30', INTERVAL 1 DAY) g(d)
),
uncovered AS (
  SELECT symbol, day FROM days
  WHERE NOT EXISTS (
    SELECT 1 FROM deliveries d
    WHERE d.symbol = days.symbol AND d.status = 'ok' AND d.received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
      AND days.day >= d.range_start AND days.day < d.range_end)
),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) AS INTEGER) AS run FROM uncovered
)
SELECT symbol, min(day) AS request_start, max(day) + 1 AS request_end, count(*) FILTER (isodow(day) <= 5) AS weekdays
FROM runs GROUP BY symbol, run HAVING count(*) FILTER (isodow(day) <= 5) > 0
