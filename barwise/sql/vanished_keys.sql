WITH {{stacked}},
marked AS (
  SELECT *, (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
             AND close IS NOT NULL AND volume IS NOT NULL) AS complete,
         row_number() OVER (PARTITION BY ticker, date ORDER BY src_rank, o_file, o_line) AS rn
  FROM stacked
),
per_key AS (
  SELECT ticker, date, count(*) AS copies, count(*) FILTER (WHERE complete) AS complete_copies,
         bool_or(rn = 1 AND NOT complete) AS first_incomplete,
         max(CASE WHEN rn = 1 THEN concat_ws(',',
             CASE WHEN open IS NULL THEN 'open' END, CASE WHEN high IS NULL THEN 'high' END,
             CASE WHEN low IS NULL THEN 'low' END, CASE WHEN close IS NULL THEN 'close' END,
             CASE WHEN volume IS NULL THEN 'volume' END) END) AS first_missing,
         arg_min_null(close, (NOT complete, src_rank, o_file, o_line)) AS first_complete_close
  FROM marked GROUP BY ticker, date
)
SELECT ticker, date, copies, complete_copies, first_missing, first_complete_close
FROM per_key WHERE first_incomplete AND complete_copies > 0
