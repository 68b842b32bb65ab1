WITH {{collected}},
judged AS (
  SELECT *, median(close) OVER w AS median, list(close) OVER w AS closes
  FROM collected WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
),
spread AS (
  SELECT *, list_median(list_transform(closes, lambda c: abs(c - median))) AS deviation FROM judged
),
prices AS (
  SELECT ticker, date, median, deviation, unnest(['open', 'high', 'low', 'close']) AS field, unnest([open, high, low, close]) AS price
  FROM spread
)
SELECT ticker, date, field, price, median, deviation FROM prices
WHERE abs(price - median) > 10 * deviation + 0.2 * abs(median) + 0.01
