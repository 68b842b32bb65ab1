WITH per AS (SELECT symbol, count(*) AS rows_estimate FROM vendor_bars GROUP BY symbol),
total AS (SELECT count(*) AS n FROM vendor_bars)
SELECT symbol, rows_estimate, rows_estimate / n AS share FROM per, total
WHERE rows_estimate >= n * 0.005
