WITH {{features}}
SELECT 'stocks_raw' AS table_name, ticker, count(*) AS registros FROM collected GROUP BY ticker
UNION ALL
SELECT 'stocks_features' AS table_name, ticker, count(*) AS registros FROM features GROUP BY ticker
