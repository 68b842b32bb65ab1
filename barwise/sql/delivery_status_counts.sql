SELECT symbol, status, count(DISTINCT delivery_id) AS requests,
       count(DISTINCT delivery_id) FILTER (WHERE received_at IS NOT NULL) AS landed,
       min(requested_at) AS first_requested, max(requested_at) AS last_requested
FROM deliveries GROUP BY symbol, status
