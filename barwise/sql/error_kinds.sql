SELECT CASE WHEN error_text IS NULL OR trim(error_text) = '' THEN 'unknown'
            ELSE trim(split_part(error_text, ':', 1)) END AS kind,
       count(*) AS requests, count(DISTINCT symbol) AS symbols,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen,
       CAST(coalesce(max(length(error_text)), 0) AS INTEGER) AS max_length
FROM deliveries WHERE status = 'error' GROUP BY ALL
