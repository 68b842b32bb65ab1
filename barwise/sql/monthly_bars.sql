WITH {{features}}
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS sessions
FROM features GROUP BY ALL
