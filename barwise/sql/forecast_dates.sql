WITH {{features}},
last AS (SELECT ticker, max(date) AS last_date FROM features GROUP BY ticker HAVING count(*) >= 2),
cand AS (
  SELECT ticker, CAST(d AS DATE) AS date
  FROM last, generate_series(last_date + INTERVAL 1 DAY, last_date + INTERVAL 50 DAY, INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5
)
SELECT ticker, CAST(step AS INTEGER) AS step, date FROM (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS step FROM cand
) WHERE step <= 30
