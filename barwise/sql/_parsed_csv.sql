csv_text AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt
  FROM csv_lines
),
csv_heads AS (
  SELECT file_name, list_transform(string_split(txt, ','), lambda x: lower(trim(x))) AS hdr
  FROM csv_text WHERE line_no = 1
),
csv_cells AS (
  SELECT t.file_name, t.line_no, t.line, t.txt, h.hdr,
         coalesce(list_sort(h.hdr) = ['close', 'date', 'high', 'low', 'open', 'ticker', 'volume'], false) AS header_ok,
         list_transform(string_split(t.txt, ','), lambda x: trim(x)) AS f
  FROM csv_text t LEFT JOIN csv_heads h USING (file_name)
),
csv_fields AS (
  SELECT *,
    line_no > 1 AND trim(txt) = '' AS ignored,
    f[list_position(hdr, 'date')] AS s_date, f[list_position(hdr, 'ticker')] AS s_ticker,
    f[list_position(hdr, 'open')] AS s_open, f[list_position(hdr, 'high')] AS s_high,
    f[list_position(hdr, 'low')] AS s_low, f[list_position(hdr, 'close')] AS s_close,
    f[list_position(hdr, 'volume')] AS s_volume
  FROM csv_cells
),
csv_judged AS (
  SELECT *,
    CASE
      WHEN NOT header_ok THEN 'bad_header'
      WHEN line_no = 1 THEN NULL
      WHEN len(f) <> 7 THEN 'field_count'
      WHEN NOT regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
           OR try_strptime(left(s_date, 10), '%Y-%m-%d') IS NULL THEN 'bad_date'
      WHEN s_ticker = '' THEN 'no_ticker'
      WHEN NOT ((s_open = '' OR lower(s_open) IN ('n/a', 'nan', 'null') OR regexp_full_match(s_open, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                AND (s_high = '' OR lower(s_high) IN ('n/a', 'nan', 'null') OR regexp_full_match(s_high, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                AND (s_low = '' OR lower(s_low) IN ('n/a', 'nan', 'null') OR regexp_full_match(s_low, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                AND (s_close = '' OR lower(s_close) IN ('n/a', 'nan', 'null') OR regexp_full_match(s_close, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))) THEN 'bad_price'
      WHEN NOT (s_volume = '' OR regexp_full_match(s_volume, '[+-]?[0-9]+(\.0+)?')) THEN 'bad_volume'
    END AS reason
  FROM csv_fields
),
parsed_csv AS (
  SELECT file_name, line_no,
         CAST(strptime(left(s_date, 10), '%Y-%m-%d') AS DATE) AS date,
         s_ticker AS ticker,
         CASE WHEN s_open = '' OR lower(s_open) IN ('n/a', 'nan', 'null') THEN NULL ELSE TRY_CAST(s_open AS DOUBLE) END AS open, CASE WHEN s_high = '' OR lower(s_high) IN ('n/a', 'nan', 'null') THEN NULL ELSE TRY_CAST(s_high AS DOUBLE) END AS high,
         CASE WHEN s_low = '' OR lower(s_low) IN ('n/a', 'nan', 'null') THEN NULL ELSE TRY_CAST(s_low AS DOUBLE) END AS low, CASE WHEN s_close = '' OR lower(s_close) IN ('n/a', 'nan', 'null') THEN NULL ELSE TRY_CAST(s_close AS DOUBLE) END AS close,
         CASE WHEN s_volume = '' THEN NULL
              ELSE TRY_CAST(regexp_extract(s_volume, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS volume
  FROM csv_judged
  WHERE line_no > 1 AND NOT ignored AND reason IS NULL
)
