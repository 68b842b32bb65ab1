WITH {{parsed_csv}},
csv_first AS (
  SELECT ticker, date, close AS csv_close, file_name, line_no FROM parsed_csv
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_name, line_no) = 1
),
store AS (
  SELECT symbol, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS vendor_close
  FROM vendor_bars
  WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                             ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT c.ticker, c.date, c.csv_close, s.vendor_close, abs(c.csv_close - s.vendor_close) AS abs_diff,
       c.file_name, c.line_no
FROM csv_first c JOIN store s ON s.symbol = c.ticker AND s.trade_date = c.date
WHERE (c.csv_close IS NULL) <> (s.vendor_close IS NULL)
   OR abs(c.csv_close - s.vendor_close) > 0.005
