WITH keys AS (
  SELECT symbol, trade_date, count(DISTINCT delivery_id) AS deliveries FROM vendor_bars
  WHERE dividends > 0 OR stock_splits > 0 GROUP BY ALL
),
newest AS (
  SELECT b.symbol, b.trade_date, b.dividends, b.stock_splits FROM vendor_bars b
  JOIN keys k USING (symbol, trade_date)
  WHERE b.dividends IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.trade_date
                             ORDER BY b.received_at DESC, b.delivery_id DESC) = 1
)
SELECT k.symbol, k.trade_date,
       CASE WHEN n.stock_splits > 0 THEN 'split' WHEN n.dividends > 0 THEN 'dividend'
            ELSE 'withdrawn' END AS kind,
       n.dividends, n.stock_splits, k.deliveries
FROM keys k LEFT JOIN newest n USING (symbol, trade_date)
