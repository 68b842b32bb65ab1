WITH vendor AS (SELECT DISTINCT symbol FROM deliveries),
cand AS (
  SELECT w.symbol,
         CASE WHEN suffix(upper(trim(w.symbol)), '.SA') THEN upper(trim(w.symbol))
              ELSE upper(trim(w.symbol)) || '.SA' END AS c
  FROM watchlist w
),
res AS (
  SELECT c.symbol,
         CASE WHEN c.symbol IN (SELECT symbol FROM vendor) THEN c.symbol
              WHEN c.c IN (SELECT symbol FROM vendor) THEN c.c END AS resolved,
         CASE WHEN c.symbol IN (SELECT symbol FROM vendor) THEN 'exact'
              WHEN c.c IN (SELECT symbol FROM vendor) THEN 'normalized'
              ELSE 'unmatched' END AS rule
  FROM cand c
)
SELECT r.symbol, r.resolved, r.rule,
       r.resolved IS NOT NULL AND EXISTS (
         SELECT 1 FROM res o WHERE o.rule = 'exact' AND o.resolved = r.resolved AND o.symbol <> r.symbol)
       AS shadowed
FROM res r
