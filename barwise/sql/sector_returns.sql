WITH {{features}},
sectors AS (SELECT symbol, nullif(trim(sector), '') AS sector FROM watchlist)
SELECT s.sector, f.date, count(*) AS tickers, avg(f.daily_return) AS mean_return,
       min(f.daily_return) AS min_return, max(f.daily_return) AS max_return
FROM features f LEFT JOIN sectors s ON s.symbol = f.ticker
WHERE f.daily_return IS NOT NULL
GROUP BY s.sector, f.date
