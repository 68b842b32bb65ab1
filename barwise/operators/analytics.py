"""Reports over the feature table: movers, spikes, breadth, sectors,
crossovers, monthly bars, drawdowns, calendars and return summaries.

All are aggregations or windows keyed by ticker or by session. Per-ticker
windows are bounded by the calendar (one row per session); per-session
windows are bounded by the number of tickers. Top-k by session uses
``row_number() <= k``, which Spark turns into a partial top-k before the
shuffle (window group limit), so only k rows per session and map task move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.text import trimmed
from barwise.functions.calendar import is_business_day, month_start
from barwise.functions.numeric import safe_div
from barwise.operators.features import by_ticker, running


def top_movers(feats: DataFrame, k: int = 5) -> DataFrame:
    """Per session, the k largest ('gain') and k smallest ('loss') daily
    returns, ties broken by ticker."""
    rets = feats.where(F.col("daily_return").isNotNull()).select("date", "ticker", "daily_return")
    sides = []
    for side, order in (("gain", F.col("daily_return").desc()),
                        ("loss", F.col("daily_return").asc())):
        w = Window.partitionBy("date").orderBy(order, F.col("ticker").asc())
        ranked = rets.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        sides.append(ranked.select("date", F.lit(side).alias("side"),
                                   F.col("rank").cast("int").alias("rank"),
                                   "ticker", "daily_return"))
    return sides[0].unionByName(sides[1])


def volume_spikes(feats: DataFrame, ratio: float = 3.0, window: int = 21) -> DataFrame:
    """Rows whose volume_ratio reaches ``ratio`` once a full frame exists."""
    if ratio <= 0:
        raise ValueError("the spike ratio must be positive")
    numbered = feats.withColumn("_n", F.row_number().over(by_ticker()))
    hits = numbered.where((F.col("_n") >= window) & (F.col("volume_ratio") >= F.lit(ratio)))
    return hits.select("ticker", "date", "volume", "volume_ma_21", "volume_ratio", "close")


def sector_returns(feats: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Equal-weighted mean daily return per trimmed sector label and session.

    The watchlist side is one row per symbol, joined on the exact symbol;
    Spark broadcasts it once AQE has measured it small.
    """
    sectors = watchlist.select(
        F.col("symbol").alias("ticker"),
        F.when(trimmed(F.col("sector")) != "", trimmed(F.col("sector"))).alias("sector"))
    rets = feats.where(F.col("daily_return").isNotNull()).select("ticker", "date", "daily_return")
    joined = rets.join(sectors, "ticker", "left")
    return joined.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.avg("daily_return").alias("mean_return"),
        F.min("daily_return").alias("min_return"),
        F.max("daily_return").alias("max_return"),
    )


def market_breadth(feats: DataFrame) -> DataFrame:
    r = F.col("daily_return")
    out = feats.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"),
        F.count_if(r == 0).alias("unchanged"),
        F.count_if(r.isNull()).alias("no_return"),
    )
    return out.withColumn(
        "advance_share",
        safe_div(F.col("advancers"), (F.col("advancers") + F.col("decliners")).cast("double")))


# Relative size under which the gap between two moving averages is rounding
# noise: a 21-row mean of doubles carries errors near 1e-15 of its size, and
# summation order differs between engines, so equal means may differ by a ULP.
MA_TIE_TOLERANCE = 1e-12


def ma_crossovers(feats: DataFrame, fast: str = "ma_7", slow: str = "ma_21") -> DataFrame:
    """Rows where the fast average crosses the slow one, per ticker.

    The gap d = fast - slow counts as exactly zero when it is within
    ``MA_TIE_TOLERANCE`` of the larger average, so mathematically equal
    averages never produce a crossing through floating-point noise.
    """
    raw = F.col(fast) - F.col(slow)
    scale = F.greatest(F.abs(F.col(fast)), F.abs(F.col(slow)))
    d = F.when(F.abs(raw) <= scale * F.lit(MA_TIE_TOLERANCE), F.lit(0.0)).otherwise(raw)
    with_d = feats.withColumn("_d", d)
    with_p = with_d.withColumn("_p", F.lag("_d").over(by_ticker()))
    p, cur = F.col("_p"), F.col("_d")
    direction = (F.when(p.isNull() | cur.isNull(), F.lit(None))
                 .when((p <= 0) & (cur > 0), F.lit("up"))
                 .when((p >= 0) & (cur < 0), F.lit("down")))
    out = with_p.withColumn("direction", direction).where(F.col("direction").isNotNull())
    return out.select("ticker", "date", "direction", "close", fast, slow)


def monthly_bars(feats: DataFrame) -> DataFrame:
    """Calendar-month bars: first open, last close, extremes, summed volume."""
    m = feats.withColumn("month", month_start("date"))
    return m.groupBy("ticker", "month").agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").cast("long").alias("volume"),
        F.count(F.lit(1)).alias("sessions"),
    ).select("ticker", "month", "open", "high", "low", "close", "volume", "sessions")


def max_drawdown(feats: DataFrame) -> DataFrame:
    """Largest fall from an earlier running peak, with peak and trough dates.

    One window pass computes the running peak, the drawdown and the date the
    current peak was set; a per-ticker minimum over (drawdown, date) then
    finds the earliest trough.
    """
    peak = F.max("close").over(running())
    with_peak = feats.select("ticker", "date", "close").withColumn("_peak", peak)
    with_peak = with_peak.withColumns({
        "_dd": F.when(F.col("_peak") > 0, F.col("close") / F.col("_peak") - 1),
        "_peak_date": F.max(F.when(F.col("close") == F.col("_peak"), F.col("date"))).over(running()),
    })
    best = F.min(F.when(F.col("_dd").isNotNull(),
                        F.struct(F.col("_dd").alias("dd"), F.col("date").alias("d"),
                                 F.col("_peak_date").alias("p"))))
    out = with_peak.groupBy("ticker").agg(F.count(F.lit(1)).alias("sessions"), best.alias("_b"))
    return out.select(
        "ticker", "sessions",
        F.col("_b")["dd"].alias("max_drawdown"),
        F.col("_b")["p"].alias("peak_date"),
        F.col("_b")["d"].alias("trough_date"),
    )


def business_day_closes(feats: DataFrame) -> DataFrame:
    """Dense Monday-to-Friday calendar per ticker, carrying the last close.

    Each row expands to the weekdays from its date up to the day before the
    ticker's next row (its own date only for the last row); the expansion is
    bounded by the gap to the next session.
    """
    nxt = F.lead("date").over(by_ticker())
    rows = feats.select("ticker", "date", "close").withColumn("_next", nxt)
    until = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date"))
    spread = rows.select(
        "ticker", "close", F.col("date").alias("source_date"),
        F.explode(F.sequence(F.col("date"), until)).alias("date"))
    dense = spread.where(is_business_day("date"))
    return dense.select(
        "ticker", "date", "close",
        (F.col("date") != F.col("source_date")).alias("filled"), "source_date")


def weekday_returns(feats: DataFrame) -> DataFrame:
    rets = feats.where(F.col("daily_return").isNotNull())
    wd = (F.weekday("date") + 1).cast("int")
    return rets.groupBy("ticker", wd.alias("weekday")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("daily_return").alias("mean_return"),
        (F.count_if(F.col("daily_return") > 0) / F.count(F.lit(1))).alias("up_share"),
    )


def ticker_return_summary(feats: DataFrame) -> DataFrame:
    r = F.col("daily_return")
    out = feats.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.count(r).alias("returns"),
        F.avg(r).alias("mean_return"),
        F.stddev_samp(r).alias("return_stddev"),
        F.max(r).alias("best_return"),
        F.min(r).alias("worst_return"),
        F.max_by("cumulative_return", "date").alias("last_cumulative_return"),
    )
    total = safe_div(F.col("last_close"), F.col("first_close")) - 1
    return out.select(
        "ticker", "first_date", "last_date", "sessions", "first_close", "last_close",
        total.alias("total_return"), "returns", "mean_return", "return_stddev",
        "best_return", "worst_return", "last_cumulative_return")


def ticker_last_dates(feats: DataFrame) -> DataFrame:
    return feats.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    ).orderBy("ticker")


QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def return_quantiles(feats: DataFrame, levels=QUANTILE_LEVELS,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of daily returns per ticker.

    ``percentile_approx`` keeps a mergeable sketch per ticker (partial
    aggregation, no sort of the group); with ``accuracy`` = 10000 the rank
    error is at most n / 10000. Each value is one of the observed returns.
    """
    rets = feats.where(F.col("daily_return").isNotNull())
    agg = rets.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", list(levels), accuracy).alias("_q"))
    ps = F.array(*[F.lit(float(p)) for p in levels])
    exploded = agg.select("ticker", "n", F.posexplode("_q").alias("_i", "value"))
    return exploded.select("ticker", F.element_at(ps, F.col("_i") + 1).alias("p"), "n", "value")
