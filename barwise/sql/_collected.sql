collect_latest AS (
  SELECT * FROM vendor_bars
  WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
    AND trade_date >= DATE '2024-12-31' AND trade_date < DATE '2026-12-31'
    AND symbol IN (SELECT symbol FROM watchlist)
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                             ORDER BY received_at DESC, delivery_id DESC) = 1
),
collect_flagged AS (
  SELECT *, (close IS NOT NULL AND adj_close IS NOT NULL AND isfinite(close)
             AND isfinite(adj_close) AND close <> 0) AS adj_ok
  FROM collect_latest
),
collected AS (
  SELECT trade_date AS date, symbol AS ticker,
         CASE WHEN isnan(CASE WHEN adj_ok THEN open * (adj_close / close) ELSE open END) THEN NULL ELSE CASE WHEN adj_ok THEN open * (adj_close / close) ELSE open END END AS open,
         CASE WHEN isnan(CASE WHEN adj_ok THEN high * (adj_close / close) ELSE high END) THEN NULL ELSE CASE WHEN adj_ok THEN high * (adj_close / close) ELSE high END END AS high,
         CASE WHEN isnan(CASE WHEN adj_ok THEN low * (adj_close / close) ELSE low END) THEN NULL ELSE CASE WHEN adj_ok THEN low * (adj_close / close) ELSE low END END AS low,
         CASE WHEN isnan(CASE WHEN adj_ok THEN adj_close ELSE close END) THEN NULL ELSE CASE WHEN adj_ok THEN adj_close ELSE close END END AS close,
         volume
  FROM collect_flagged
)
