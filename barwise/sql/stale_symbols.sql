WITH last AS (
  SELECT symbol, max(trade_date) AS last_date FROM vendor_bars
  WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00' GROUP BY symbol
),
lagged AS (
  SELECT w.symbol, l.last_date,
         CASE WHEN l.last_date IS NOT NULL THEN (
           SELECT CAST(count(*) AS INTEGER)
           FROM generate_series(l.last_date + INTERVAL 1 DAY, DATE '2026-12-31' - INTERVAL 1 DAY,
                                INTERVAL 1 DAY) g(d)
           WHERE isodow(d) <= 5) END AS lag_weekdays
  FROM watchlist w LEFT JOIN last l USING (symbol)
)
SELECT symbol, last_date, lag_weekdays FROM lagged
WHERE last_date IS NULL OR lag_weekdays >= 5
