SELECT timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS window_start, status,
       count(*) AS requests, count(received_at) AS landed,
       count(*) FILTER (WHERE received_at IS NOT NULL
                        AND (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 > 86400) AS late
FROM deliveries GROUP BY ALL
