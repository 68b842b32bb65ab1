SELECT trade_date, count(*) AS rows, CAST(count(DISTINCT symbol) AS DOUBLE) AS symbols_estimate
FROM vendor_bars GROUP BY trade_date
