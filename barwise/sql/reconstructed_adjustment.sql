WITH store AS (
  SELECT symbol, trade_date,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         coalesce(CASE WHEN isnan(dividends) THEN NULL ELSE dividends END, 0) AS dividends,
         coalesce(CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END, 0) AS stock_splits
  FROM vendor_bars
  WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                             ORDER BY received_at DESC, delivery_id DESC) = 1
),
terms AS (
  SELECT *,
    (CASE WHEN stock_splits > 0 THEN 1.0 / stock_splits ELSE 1.0 END)
    * (CASE WHEN dividends > 0 AND lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) IS NOT NULL
                 AND lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) <> 0
            THEN 1.0 - dividends / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date)
            ELSE 1.0 END) AS term
  FROM store
),
factors AS (
  SELECT *, coalesce(product(term) OVER (PARTITION BY symbol ORDER BY trade_date
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS factor
  FROM terms
)
SELECT symbol, trade_date, close, factor, close * factor AS adj_calc, adj_close AS adj_vendor,
       CASE WHEN close IS NOT NULL AND adj_close IS NOT NULL AND adj_close <> 0
            THEN abs(close * factor - adj_close) / abs(adj_close) END AS rel_diff
FROM factors
