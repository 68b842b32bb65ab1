WITH {{features}}
SELECT * FROM features
