WITH {{features}}
SELECT ticker, date, 21 AS window, volume_ma_21 AS volume_ma, volume_ratio FROM features
