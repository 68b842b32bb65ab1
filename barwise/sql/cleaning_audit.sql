WITH {{collected}}
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE NOT (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                                   AND close IS NOT NULL AND volume IS NOT NULL)) AS rows_removed,
       count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                              AND close IS NOT NULL AND volume IS NOT NULL) AS rows_kept,
       count(DISTINCT ticker) AS tickers_in,
       count(DISTINCT ticker) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                                         AND close IS NOT NULL AND volume IS NOT NULL) AS tickers_kept
FROM collected
