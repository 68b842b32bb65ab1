SELECT symbol, trade_date, count(*) AS rows, count(DISTINCT delivery_id) AS deliveries,
       min(CASE WHEN isnan(close) THEN NULL ELSE close END) AS min_close,
       max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS max_close,
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS null_closes
FROM vendor_bars GROUP BY symbol, trade_date
HAVING count(CASE WHEN isnan(close) THEN NULL ELSE close END) >= 2
   AND max(CASE WHEN isnan(close) THEN NULL ELSE close END)
       - min(CASE WHEN isnan(close) THEN NULL ELSE close END) > 0.01
