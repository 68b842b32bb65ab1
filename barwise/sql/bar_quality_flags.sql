WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date, open, high, low, close, adj_close,
         volume, dividends, stock_splits, delivery_id, seq_in_delivery, received_at) AS copy_no
  FROM vendor_bars
),
issues AS (
  SELECT symbol, unnest([
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price' END,
    CASE WHEN isnan(close) THEN 'nan_close' END,
    CASE WHEN open = 0 OR high = 0 OR low = 0 OR close = 0 OR adj_close = 0 THEN 'zero_price' END,
    CASE WHEN high < low THEN 'crossed_high_low' END,
    CASE WHEN volume IS NULL THEN 'null_volume' END,
    CASE WHEN volume = 0 THEN 'zero_volume' END,
    CASE WHEN copy_no > 1 THEN 'exact_copy' END]) AS issue
  FROM numbered
),
names AS (
  SELECT unnest(['null_price', 'nan_close', 'zero_price', 'crossed_high_low',
                 'null_volume', 'zero_volume', 'exact_copy']) AS issue
)
SELECT n.issue, count(i.symbol) AS rows, count(DISTINCT i.symbol) AS symbols
FROM names n LEFT JOIN issues i ON i.issue = n.issue
GROUP BY n.issue
