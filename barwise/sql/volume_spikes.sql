WITH {{features}},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM features
)
SELECT ticker, date, volume, volume_ma_21, volume_ratio, close FROM numbered
WHERE n >= 21 AND volume_ratio >= 3
