WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date, open, high, low, close, adj_close,
         volume, dividends, stock_splits, delivery_id, seq_in_delivery, received_at) AS copy_no
  FROM vendor_bars
),
judged AS (
  SELECT b.delivery_id, b.seq_in_delivery, b.symbol, b.trade_date,
    CASE
      WHEN copy_no > 1 THEN 'exact_copy'
      WHEN d.delivery_id IS NULL THEN 'unknown_delivery'
      WHEN b.trade_date < d.range_start OR b.trade_date >= d.range_end THEN 'out_of_range'
      WHEN b.open IS NULL OR b.high IS NULL OR b.low IS NULL OR b.close IS NULL
           OR isnan(b.open) OR isnan(b.high) OR isnan(b.low) OR isnan(b.close) THEN 'null_price'
      WHEN b.open <= 0 OR b.high <= 0 OR b.low <= 0 OR b.close <= 0
           OR isinf(b.open) OR isinf(b.high) OR isinf(b.low) OR isinf(b.close) THEN 'bad_price'
      WHEN b.high < b.low OR b.open < b.low OR b.open > b.high
           OR b.close < b.low OR b.close > b.high THEN 'crossed'
      WHEN b.volume IS NULL OR b.volume < 0 THEN 'bad_volume'
    END AS reason
  FROM numbered b LEFT JOIN deliveries d USING (delivery_id)
)
SELECT * FROM judged WHERE reason IS NOT NULL
