WITH {{features}},
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM features GROUP BY ticker),
days AS (
  SELECT ticker, CAST(d AS DATE) AS date
  FROM spans, generate_series(first_date, last_date, INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5
)
SELECT d.ticker, d.date, f.close, f.date <> d.date AS filled, f.date AS source_date
FROM days d
ASOF JOIN features f ON f.ticker = d.ticker AND f.date <= d.date
