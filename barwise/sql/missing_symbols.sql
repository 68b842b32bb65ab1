WITH with_bars AS (
  SELECT DISTINCT symbol FROM vendor_bars
  WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
    AND trade_date >= DATE '2024-12-31' AND trade_date < DATE '2026-12-31'
),
asked AS (
  SELECT * FROM deliveries WHERE requested_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
),
last_req AS (
  SELECT symbol, status, error_text FROM asked
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, delivery_id DESC) = 1
),
counts AS (SELECT symbol, count(*) AS requests FROM asked GROUP BY symbol)
SELECT w.symbol, l.status AS last_status, l.error_text AS last_error,
       coalesce(c.requests, 0) AS requests
FROM watchlist w
LEFT JOIN last_req l ON l.symbol = w.symbol
LEFT JOIN counts c ON c.symbol = w.symbol
WHERE w.symbol NOT IN (SELECT symbol FROM with_bars)
