WITH latest AS (
  SELECT * FROM vendor_bars
  WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                             ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT symbol, trade_date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume,
       CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
       CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits,
       delivery_id, received_at
FROM latest
