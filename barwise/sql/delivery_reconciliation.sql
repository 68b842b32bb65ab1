WITH per AS (
  SELECT b.delivery_id, count(*) AS bars, count(DISTINCT b.trade_date) AS dates,
         count(*) FILTER (WHERE d.delivery_id IS NOT NULL
                          AND (b.trade_date < d.range_start OR b.trade_date >= d.range_end)) AS out_of_range,
         count(*) FILTER (WHERE d.delivery_id IS NOT NULL AND b.symbol IS DISTINCT FROM d.symbol) AS foreign_symbol
  FROM vendor_bars b LEFT JOIN deliveries d USING (delivery_id)
  GROUP BY b.delivery_id
),
ids AS (SELECT delivery_id FROM deliveries UNION SELECT delivery_id FROM per)
SELECT i.delivery_id, d.symbol, d.status,
       coalesce(p.bars, 0) AS bars, coalesce(p.dates, 0) AS dates,
       coalesce(p.out_of_range, 0) AS out_of_range, coalesce(p.foreign_symbol, 0) AS foreign_symbol,
       coalesce(d.status IS NOT NULL AND (
         (d.status = 'ok' AND coalesce(p.out_of_range, 0) = 0 AND coalesce(p.foreign_symbol, 0) = 0)
         OR (d.status IN ('empty', 'error') AND coalesce(p.bars, 0) = 0)), false) AS consistent
FROM ids i LEFT JOIN deliveries d USING (delivery_id) LEFT JOIN per p USING (delivery_id)
