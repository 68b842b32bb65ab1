WITH {{collected}}
SELECT date, ticker, open, high, low, close, volume FROM collected
