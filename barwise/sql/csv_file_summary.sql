WITH {{parsed_csv}},
flags AS (
  SELECT *, line_no > 1 AND NOT ignored AND reason IS NULL AS accepted,
         NOT ignored AND reason IS NOT NULL AS rejected,
         CAST(try_strptime(left(s_date, 10), '%Y-%m-%d') AS DATE) AS d
  FROM csv_judged
)
SELECT file_name,
       coalesce(bool_or(line_no = 1 AND hdr[len(hdr)] = 'ticker'), false) AS ticker_last,
       count(*) AS lines,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE rejected) AS rejected,
       count(DISTINCT s_ticker) FILTER (WHERE accepted) AS tickers,
       min(d) FILTER (WHERE accepted) AS first_date,
       max(d) FILTER (WHERE accepted) AS last_date,
       count(*) FILTER (WHERE accepted) - count(DISTINCT (s_ticker, d)) FILTER (WHERE accepted) AS duplicate_dates
FROM flags GROUP BY file_name
