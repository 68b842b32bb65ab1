WITH {{features}}
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
FROM features GROUP BY ticker ORDER BY ticker
