WITH vendor AS (SELECT DISTINCT symbol AS suggestion FROM deliveries),
typed AS (
  SELECT DISTINCT symbol,
         CASE WHEN suffix(upper(trim(symbol)), '.SA') THEN upper(trim(symbol)) ELSE upper(trim(symbol)) || '.SA' END AS c
  FROM watchlist
)
SELECT symbol, suggestion FROM typed, vendor
WHERE symbol NOT IN (SELECT suggestion FROM vendor) AND c NOT IN (SELECT suggestion FROM vendor)
  AND damerau_levenshtein(c, suggestion) = 1
