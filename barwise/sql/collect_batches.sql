WITH entries AS (
  SELECT batch_id, received_at, unnest(header) AS entry, generate_subscripts(header, 1) AS place
  FROM batch_downloads WHERE received_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00'
),
places AS (
  SELECT batch_id, received_at, entry.symbol AS ticker, replace(lower(entry.field), ' ', '_') AS field, min(place) AS place
  FROM entries WHERE entry.symbol IS NOT NULL AND entry.field IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
cell AS (
  SELECT p.*, r.trade_date AS date, CASE WHEN isfinite(r.cells[p.place]) THEN r.cells[p.place] END AS v
  FROM places p JOIN batch_rows r USING (batch_id)
),
bars AS (
  SELECT date, ticker, received_at, batch_id,
         max(v) FILTER (field = 'open') AS open, max(v) FILTER (field = 'high') AS high,
         max(v) FILTER (field = 'low') AS low, max(v) FILTER (field = 'close') AS close,
         CAST(max(v) FILTER (field = 'volume' AND v = floor(v)) AS BIGINT) AS volume
  FROM cell GROUP BY date, ticker, received_at, batch_id
)
SELECT date, ticker, open, high, low, close, volume FROM bars
WHERE coalesce(open, high, low, close, volume) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, batch_id DESC) = 1
