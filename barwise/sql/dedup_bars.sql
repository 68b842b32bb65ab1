WITH {{stacked}}
SELECT date, ticker, open, high, low, close, volume, source FROM deduped
