WITH {{features}}
SELECT ticker, CAST(isodow(date) AS INTEGER) AS weekday, count(*) AS sessions,
       avg(daily_return) AS mean_return,
       count(*) FILTER (WHERE daily_return > 0) / count(*) AS up_share
FROM features WHERE daily_return IS NOT NULL GROUP BY ALL
