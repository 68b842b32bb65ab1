WITH per AS (
  SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
         count(DISTINCT trade_date) AS sessions, count(DISTINCT delivery_id) AS deliveries,
         count(DISTINCT trade_date) FILTER (WHERE isodow(trade_date) <= 5) AS wd
  FROM vendor_bars GROUP BY symbol
),
span AS (
  SELECT symbol, count(*) AS span_wd
  FROM per, generate_series(first_date, last_date, INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5 GROUP BY symbol
)
SELECT p.symbol, p.first_date, p.last_date, p.sessions,
       coalesce(s.span_wd, 0) - p.wd AS missing_weekdays, p.deliveries
FROM per p LEFT JOIN span s USING (symbol)
