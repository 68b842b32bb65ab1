WITH {{features}}
SELECT * FROM features
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
