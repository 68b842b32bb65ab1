WITH {{features}},
fc AS (SELECT ticker, count(*) + 30 AS n FROM features GROUP BY ticker HAVING count(*) >= 2)
SELECT 'collect' AS stage, (SELECT count(*) FROM collected) AS rows
UNION ALL SELECT 'features', (SELECT count(*) FROM features)
UNION ALL SELECT 'publish', (SELECT count(*) FROM collected) + (SELECT count(*) FROM features)
UNION ALL SELECT 'forecast', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM fc)
