WITH {{stacked}}
SELECT date, ticker, open, high, low, close, volume FROM deduped
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL
ORDER BY ticker NULLS LAST, date NULLS LAST
