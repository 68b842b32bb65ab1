WITH {{features}}
SELECT ticker, date, 21 AS window, volatility_21d AS volatility FROM features
