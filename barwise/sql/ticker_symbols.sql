WITH per AS (
  SELECT symbol, count(*) AS bars FROM (SELECT DISTINCT * FROM vendor_bars) GROUP BY symbol
),
named AS (SELECT *, lower(replace(symbol, '.SA', '')) AS file_symbol FROM per)
SELECT symbol, file_symbol, count(*) OVER (PARTITION BY file_symbol) > 1 AS collides, bars
FROM named
