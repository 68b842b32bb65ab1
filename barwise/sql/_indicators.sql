feature_input AS (
  SELECT * FROM collected
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
),
feature_step AS (
  SELECT *,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS ma_21,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30,
    close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS daily_return,
    coalesce(sum(CASE WHEN close = 0 THEN 1 ELSE 0 END) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS zeros_before,
    avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS volume_ma_21,
    (high - low) / nullif(low, 0) * 100 AS price_range_pct
  FROM feature_input
),
features AS (
  SELECT date, ticker, open, high, low, close, volume, ma_7, ma_21, ma_30, daily_return,
    CASE WHEN zeros_before = 0 THEN product(1 + daily_return) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 END
      AS cumulative_return,
    stddev_samp(daily_return) OVER (
      PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS volatility_21d,
    volume_ma_21,
    volume / nullif(volume_ma_21, 0) AS volume_ratio,
    price_range_pct
  FROM feature_step
)
