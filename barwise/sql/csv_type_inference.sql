WITH txt AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM csv_lines
),
heads AS (
  SELECT file_name, list_transform(string_split(t, ','), lambda x: lower(trim(x))) AS hdr
  FROM txt WHERE line_no = 1
),
cols AS (
  SELECT file_name, CAST(pos AS INTEGER) AS position, hdr[pos] AS column_name
  FROM heads, generate_series(1, len(hdr)) g(pos)
),
data AS (
  SELECT d.file_name, list_transform(string_split(d.t, ','), lambda x: trim(x)) AS f
  FROM txt d JOIN heads h USING (file_name)
  WHERE d.line_no > 1 AND len(string_split(d.t, ',')) = len(h.hdr)
),
cells AS (
  SELECT file_name, CAST(pos AS INTEGER) AS position, f[pos] AS v
  FROM data, generate_series(1, len(f)) g(pos)
),
stats AS (
  SELECT file_name, position,
    count(*) FILTER (WHERE v NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')) AS non_null,
    count(*) FILTER (WHERE v NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')
                       AND NOT regexp_full_match(v, '[+-]?[0-9]+')) AS not_int,
    count(*) FILTER (WHERE v NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')
                       AND NOT regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS not_num,
    count(*) FILTER (WHERE v NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')
                       AND NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS not_date,
    count(*) FILTER (WHERE v NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')
                       AND NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')) AS not_ts
  FROM cells GROUP BY ALL
)
SELECT c.file_name, c.position, c.column_name,
  CASE WHEN coalesce(s.non_null, 0) = 0 THEN 'double'
       WHEN s.not_int = 0 THEN 'bigint'
       WHEN s.not_num = 0 THEN 'double'
       WHEN s.not_date = 0 THEN 'date'
       WHEN s.not_ts = 0 THEN 'timestamp'
       ELSE 'string' END AS inferred,
  coalesce(s.non_null, 0) AS non_null
FROM cols c LEFT JOIN stats s USING (file_name, position)
