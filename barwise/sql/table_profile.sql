WITH {{features}},
fc AS (SELECT ticker, count(*) + 30 AS n FROM features GROUP BY ticker HAVING count(*) >= 2)
SELECT 'stocks_raw' AS table_name, count(*) AS rows, count(DISTINCT ticker) AS tickers FROM collected
UNION ALL
SELECT 'stocks_features', count(*), count(DISTINCT ticker) FROM features
UNION ALL
SELECT 'stocks_forecast', coalesce(sum(n), 0), count(*) FROM fc
