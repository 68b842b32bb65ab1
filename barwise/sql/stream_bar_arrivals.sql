SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start,
       count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT delivery_id) AS deliveries
FROM vendor_bars GROUP BY ALL
