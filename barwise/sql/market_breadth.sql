WITH {{features}}
SELECT date, count(*) AS tickers,
       count(*) FILTER (WHERE daily_return > 0) AS advancers,
       count(*) FILTER (WHERE daily_return < 0) AS decliners,
       count(*) FILTER (WHERE daily_return = 0) AS unchanged,
       count(*) FILTER (WHERE daily_return IS NULL) AS no_return,
       count(*) FILTER (WHERE daily_return > 0)
         / nullif(count(*) FILTER (WHERE daily_return > 0) + count(*) FILTER (WHERE daily_return < 0), 0)
         AS advance_share
FROM features GROUP BY date
