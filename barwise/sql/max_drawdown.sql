WITH {{features}},
peaks AS (
  SELECT ticker, date, close,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM features
),
dd AS (
  SELECT *, CASE WHEN peak > 0 THEN close / peak - 1 END AS drawdown,
         max(CASE WHEN close = peak THEN date END) OVER (
           PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_date
  FROM peaks
),
best AS (
  SELECT ticker, drawdown, date AS trough_date, peak_date FROM dd WHERE drawdown IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, date) = 1
)
SELECT s.ticker, s.sessions, b.drawdown AS max_drawdown, b.peak_date, b.trough_date
FROM (SELECT ticker, count(*) AS sessions FROM features GROUP BY ticker) s
LEFT JOIN best b USING (ticker)
