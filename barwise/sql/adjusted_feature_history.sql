WITH landed AS (
  SELECT * FROM vendor_bars WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
),
newest AS (
  SELECT symbol, trade_date, volume, CASE WHEN isfinite(open) THEN open END AS open,
         CASE WHEN isfinite(high) THEN high END AS high, CASE WHEN isfinite(low) THEN low END AS low,
         CASE WHEN isfinite(close) THEN close END AS close
  FROM landed QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, delivery_id DESC) = 1
),
actions AS (
  SELECT symbol, trade_date, dividends, stock_splits FROM landed WHERE dividends IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, delivery_id DESC) = 1
),
bars AS (
  SELECT n.*, a.dividends, a.stock_splits,
         last_value(CASE WHEN n.close > 0 THEN n.close END IGNORE NULLS) OVER (
           PARTITION BY n.symbol ORDER BY n.trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM newest n LEFT JOIN actions a ON a.symbol = n.symbol AND a.trade_date = n.trade_date
),
terms AS (
  SELECT symbol, trade_date, 1 / nullif(stock_splits, 0) AS split_term, 1 - dividends / previous AS dividend_term FROM bars
),
events AS (
  SELECT symbol, trade_date,
         (CASE WHEN isfinite(split_term) AND split_term > 0 THEN split_term ELSE 1 END)
         * (CASE WHEN isfinite(dividend_term) AND dividend_term > 0 THEN dividend_term ELSE 1 END) AS ratio
  FROM terms
),
factors AS (
  SELECT b.symbol, b.trade_date,
         coalesce(product(e.ratio) FILTER (e.trade_date > b.trade_date AND e.trade_date <= DATE '2026-12-31'), 1)
         / coalesce(product(e.ratio) FILTER (e.trade_date <= b.trade_date AND e.trade_date > DATE '2026-12-31'), 1) AS factor
  FROM bars b LEFT JOIN events e ON e.symbol = b.symbol AND e.ratio <> 1
  GROUP BY b.symbol, b.trade_date
),
collected AS (
  SELECT trade_date AS date, symbol AS ticker, open * factor AS open, high * factor AS high, low * factor AS low,
         close * factor AS close, volume
  FROM bars JOIN factors USING (symbol, trade_date)
),
{{indicators}}
SELECT * FROM features
