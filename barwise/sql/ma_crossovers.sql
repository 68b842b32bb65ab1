WITH {{features}},
g AS (
  SELECT *, CASE WHEN abs(ma_7 - ma_21) <= greatest(abs(ma_7), abs(ma_21)) * 1e-12
                 THEN 0.0 ELSE ma_7 - ma_21 END AS gap
  FROM features
),
d AS (
  SELECT *, gap AS dd, lag(gap) OVER (PARTITION BY ticker ORDER BY date) AS pd
  FROM g
)
SELECT ticker, date,
       CASE WHEN pd <= 0 AND dd > 0 THEN 'up' ELSE 'down' END AS direction,
       close, ma_7, ma_21
FROM d
WHERE pd IS NOT NULL AND dd IS NOT NULL
  AND ((pd <= 0 AND dd > 0) OR (pd >= 0 AND dd < 0))
