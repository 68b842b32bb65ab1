WITH rows AS (
  SELECT DISTINCT symbol, trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume,
         CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
         CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits,
         delivery_id, seq_in_delivery, received_at
  FROM vendor_bars
),
marked AS (
  SELECT *, lag((open, high, low, close, adj_close, volume, dividends, stock_splits)) OVER w AS prev
  FROM rows WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY received_at, delivery_id)
),
starts AS (
  SELECT * FROM marked
  WHERE prev IS NULL
     OR prev IS DISTINCT FROM (open, high, low, close, adj_close, volume, dividends, stock_splits)
)
SELECT symbol, trade_date,
       CAST(row_number() OVER w AS INTEGER) AS version,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       delivery_id, open, high, low, close, adj_close, volume
FROM starts WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY received_at, delivery_id)
