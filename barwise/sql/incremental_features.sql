WITH {{features}}
SELECT date, ticker, close, ma_7, ma_21, ma_30, daily_return, cumulative_return, volatility_21d,
       volume_ma_21, volume_ratio, price_range_pct, open, high, low, volume
FROM features
