WITH {{features}}
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS sessions,
       arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
       arg_max(close, date) / nullif(arg_min(close, date), 0) - 1 AS total_return,
       count(daily_return) AS returns, avg(daily_return) AS mean_return,
       stddev_samp(daily_return) AS return_stddev, max(daily_return) AS best_return,
       min(daily_return) AS worst_return,
       arg_max_null(cumulative_return, date) AS last_cumulative_return
FROM features GROUP BY ticker
