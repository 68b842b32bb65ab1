{{collected}},
{{parsed_csv}},
stacked AS (
  SELECT date, ticker, open, high, low, close, volume, 'vendor' AS source,
         0 AS src_rank, CAST(NULL AS VARCHAR) AS o_file, CAST(NULL AS INTEGER) AS o_line
  FROM collected
  UNION ALL
  SELECT date, ticker, open, high, low, close, volume, 'csv' AS source, 1, file_name, line_no
  FROM parsed_csv
),
deduped AS (
  SELECT * FROM stacked
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY src_rank, o_file, o_line) = 1
)
