"""Split and dividend adjustment.

The vendor's ``adj_close`` already folds in every later split and dividend it
knew of on the request day. Adjusting a bar scales open, high and low by
``adj_close / close`` and replaces close by ``adj_close``; volume is left as
traded. Bars without a usable ratio stay as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import finite_or_null, is_finite


def adjustable(close: str = "close", adj_close: str = "adj_close"):
    """Both closes finite and the raw close not 0."""
    return is_finite(close) & is_finite(adj_close) & (F.col(close) != 0)


def adjust_prices(bars: DataFrame, flag: str | None = None) -> DataFrame:
    """Adjusted open, high, low and close; NaN and infinities become NULL.

    ``adj_close`` is dropped. When ``flag`` names a column, it tells whether
    the bar was adjusted.
    """
    ok = adjustable()
    factor = F.col("adj_close") / F.col("close")
    changed = {
        c: finite_or_null(F.when(ok, F.col(c) * factor).otherwise(F.col(c)))
        for c in ("open", "high", "low")}
    changed["close"] = finite_or_null(F.when(ok, F.col("adj_close")).otherwise(F.col("close")))
    if flag:
        changed[flag] = ok
    # All at once, so that each reads the closes as delivered.
    return bars.withColumns(changed).drop("adj_close")


def reconstructed_adjustment(store: DataFrame) -> DataFrame:
    """Adjusted closes recomputed from raw closes and reported actions.

    Per symbol in date order, a row's factor is the product over later rows of
    ``1 / stock_splits`` (when positive) times ``1 - dividends / c`` (when the
    dividend is positive and c, the close of the row just before the event, is
    usable). The suffix product is a running product over the rows after the
    current one, so the job is one sorted window pass per symbol.
    """
    # One descending sort serves both windows: the previous session is the
    # next row, and "later rows" is a growing frame, computed incrementally.
    newest_first = Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    divs = F.coalesce(F.col("dividends"), F.lit(0.0))
    splits = F.coalesce(F.col("stock_splits"), F.lit(0.0))
    prev_close = F.lead("close").over(newest_first)
    split_term = F.when(splits > 0, F.lit(1.0) / splits).otherwise(F.lit(1.0))
    div_term = F.when(
        (divs > 0) & prev_close.isNotNull() & (prev_close != 0),
        F.lit(1.0) - divs / prev_close).otherwise(F.lit(1.0))
    events = store.withColumn("_term", split_term * div_term)
    factor = F.coalesce(F.product("_term").over(later), F.lit(1.0))
    out = events.withColumn("factor", factor)
    out = out.withColumn("adj_calc", F.when(F.col("close").isNotNull(),
                                            F.col("close") * F.col("factor")))
    rel = F.when(
        F.col("adj_calc").isNotNull() & F.col("adj_close").isNotNull()
        & (F.col("adj_close") != 0),
        F.abs(F.col("adj_calc") - F.col("adj_close")) / F.abs(F.col("adj_close")))
    return out.select(
        "symbol", "trade_date", "close", "factor", "adj_calc",
        F.col("adj_close").alias("adj_vendor"), rel.alias("rel_diff"))
