WITH days AS (
  SELECT CAST(d AS DATE) AS as_of_date
  FROM generate_series(DATE '2026-12-14', DATE '2026-12-25', INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5
),
seen AS (
  SELECT DISTINCT a.as_of_date, b.symbol, b.trade_date
  FROM days a JOIN vendor_bars b
    ON CAST(timezone('UTC', b.received_at) AS DATE) <= a.as_of_date
   AND b.trade_date < a.as_of_date
   AND b.trade_date >= a.as_of_date - INTERVAL 730 DAY
  WHERE b.symbol IN (SELECT symbol FROM watchlist)
)
SELECT as_of_date, symbol AS ticker, count(*) AS rows, max(trade_date) AS last_date
FROM seen GROUP BY ALL
