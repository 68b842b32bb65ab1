WITH counts AS (SELECT delivery_id, count(*) AS bars FROM vendor_bars GROUP BY delivery_id),
lagged AS (
  SELECT *, (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS lag_s FROM deliveries
  WHERE received_at IS NOT NULL
)
SELECT l.delivery_id, l.symbol, l.feed, l.requested_at, l.received_at, l.lag_s / 3600.0 AS lag_hours,
       coalesce(c.bars, 0) AS bars
FROM lagged l LEFT JOIN counts c USING (delivery_id)
WHERE l.lag_s > 86400
