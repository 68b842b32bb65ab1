WITH per AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM vendor_bars GROUP BY symbol),
days AS (
  SELECT symbol, CAST(d AS DATE) AS trade_date
  FROM per, generate_series(f, l, INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5 AND d > f AND d < l
)
SELECT symbol, trade_date FROM days
EXCEPT
SELECT symbol, trade_date FROM vendor_bars
