WITH latest AS (
  SELECT * FROM vendor_bars
  WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, delivery_id DESC) = 1
),
pairs AS (
  SELECT symbol, trade_date, lag(trade_date) OVER w AS previous_date, lag(close) OVER w AS previous_close, open, close
  FROM latest WHERE isfinite(open) AND isfinite(close) AND open >= 0.10 AND close >= 0.10
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
fitting AS (
  SELECT p.*, r.ratio FROM pairs p, (VALUES (2.0), (3.0), (4.0), (5.0), (10.0), (0.5), (0.2), (0.1)) r(ratio)
  WHERE trade_date - previous_date <= 7
    AND abs(previous_close / open - ratio::DOUBLE) <= 0.1 * ratio::DOUBLE AND abs(previous_close / close - ratio::DOUBLE) <= 0.1 * ratio::DOUBLE
)
SELECT symbol, trade_date, previous_date, previous_close, open, close, ratio::DOUBLE AS ratio FROM fitting f
WHERE NOT EXISTS (
  SELECT 1 FROM vendor_bars v
  WHERE v.symbol = f.symbol AND v.trade_date > f.previous_date AND v.trade_date <= f.trade_date
    AND v.stock_splits > 0 AND NOT isnan(v.stock_splits) AND v.received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY abs(previous_close / close / ratio::DOUBLE - 1), ratio) = 1
