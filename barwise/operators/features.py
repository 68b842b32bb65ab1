"""Per-ticker indicators over cleaned daily bars.

Every indicator is a window over ``partitionBy("ticker").orderBy("date")``
with row frames: a frame of n is the current row and up to n-1 earlier rows,
gaps between sessions are not filled, and partial frames count. All windows
share one partitioning and one order, so the plan holds a single exchange on
ticker and a single sort, followed by window operators that stream through
each ticker's rows. A ticker has at most one row per session, so a window
partition is bounded by the length of the calendar, not by the data volume.

Division never yields NaN or infinity: a zero divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import finite_or_null, safe_div
from barwise.schema import FEATURE_COLUMNS

MA_WINDOWS = (7, 21, 30)
VOLATILITY_WINDOW = 21
VOLUME_WINDOW = 21


def by_ticker(partition: str = "ticker", order: str = "date") -> Window:
    return Window.partitionBy(partition).orderBy(order)


def trailing(n: int, partition: str = "ticker", order: str = "date") -> Window:
    return by_ticker(partition, order).rowsBetween(-(n - 1), 0)


def running(partition: str = "ticker", order: str = "date") -> Window:
    return by_ticker(partition, order).rowsBetween(Window.unboundedPreceding, 0)


def daily_return_col(partition: str = "ticker", order: str = "date") -> Column:
    """close / previous close - 1; NULL on the first row or after a zero close."""
    return safe_div(F.col("close"), F.lag("close").over(by_ticker(partition, order))) - 1


def add_moving_averages(df: DataFrame, windows=MA_WINDOWS) -> DataFrame:
    return df.withColumns({
        f"ma_{n}": finite_or_null(F.avg("close").over(trailing(n))) for n in windows})


def add_daily_return(df: DataFrame) -> DataFrame:
    return df.withColumn("daily_return", daily_return_col())


def add_cumulative_return(df: DataFrame) -> DataFrame:
    """Running product of (1 + daily_return) minus 1.

    NULL on the first row, and on every row after a zero close, where the
    compounded value would be non-finite.
    """
    zeros_before = F.sum((F.col("close") == 0).cast("int")).over(
        by_ticker().rowsBetween(Window.unboundedPreceding, -1))
    compounded = F.product(F.lit(1.0) + F.col("daily_return")).over(running()) - 1
    return df.withColumn(
        "cumulative_return",
        F.when(F.coalesce(zeros_before, F.lit(0)) == 0, compounded))


def add_volatility(df: DataFrame, window: int = VOLATILITY_WINDOW,
                   name: str | None = None) -> DataFrame:
    """Sample standard deviation of the non-null daily returns in the frame;
    NULL with fewer than two."""
    name = name or f"volatility_{window}d"
    return df.withColumn(name, F.stddev_samp("daily_return").over(trailing(window)))


def add_volume_ma(df: DataFrame, window: int = VOLUME_WINDOW,
                  ma_name: str | None = None, ratio_name: str = "volume_ratio") -> DataFrame:
    """Mean volume over the frame and today's volume relative to it."""
    ma_name = ma_name or f"volume_ma_{window}"
    out = df.withColumn(ma_name, F.avg("volume").over(trailing(window)))
    return out.withColumn(ratio_name, safe_div(F.col("volume"), F.col(ma_name)))


def add_price_range(df: DataFrame) -> DataFrame:
    """(high - low) / low * 100, NULL when low is 0."""
    return df.withColumn(
        "price_range_pct", safe_div(F.col("high") - F.col("low"), F.col("low")) * 100)


def add_features(clean: DataFrame) -> DataFrame:
    """The nine indicators in the published column order.

    Extra input columns (such as a source tag) are kept after the raw columns.
    """
    extra = [c for c in clean.columns if c not in FEATURE_COLUMNS]
    out = (clean
           .transform(add_moving_averages)
           .transform(add_daily_return)
           .transform(add_cumulative_return)
           .transform(add_volatility)
           .transform(add_volume_ma)
           .transform(add_price_range))
    raw = FEATURE_COLUMNS[:7]
    return out.select(*raw, *extra, *FEATURE_COLUMNS[7:])


def rolling_volatility(clean: DataFrame, window: int = VOLATILITY_WINDOW) -> DataFrame:
    if window < 2:
        raise ValueError("the volatility window needs at least 2 rows")
    out = add_volatility(clean.transform(add_daily_return), window, name="volatility")
    return out.select("ticker", "date", F.lit(window).alias("window"), "volatility")


def volume_average(clean: DataFrame, window: int = VOLUME_WINDOW) -> DataFrame:
    if window < 1:
        raise ValueError("the volume window needs at least 1 row")
    out = add_volume_ma(clean, window, ma_name="volume_ma")
    return out.select("ticker", "date", F.lit(window).alias("window"),
                      "volume_ma", "volume_ratio")
