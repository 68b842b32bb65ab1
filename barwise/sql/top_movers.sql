WITH {{features}},
rets AS (SELECT date, ticker, daily_return FROM features WHERE daily_return IS NOT NULL),
gains AS (
  SELECT date, 'gain' AS side,
         row_number() OVER (PARTITION BY date ORDER BY daily_return DESC, ticker) AS rank,
         ticker, daily_return FROM rets
),
losses AS (
  SELECT date, 'loss' AS side,
         row_number() OVER (PARTITION BY date ORDER BY daily_return ASC, ticker) AS rank,
         ticker, daily_return FROM rets
)
SELECT date, side, CAST(rank AS INTEGER) AS rank, ticker, daily_return FROM gains WHERE rank <= 5
UNION ALL
SELECT date, side, CAST(rank AS INTEGER) AS rank, ticker, daily_return FROM losses WHERE rank <= 5
