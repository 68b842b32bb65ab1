"""Suspect input: mistyped symbols, splits that nobody reported, bad price ticks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import is_finite
from barwise.functions.symbols import normalized_symbol
from barwise.operators.latest import bar_store, landed_by
from barwise.operators.quality import watchlist_resolution

PRICES = ("open", "high", "low", "close")


# ---------------------------------------------------------------- symbols

def _without_one(c: str) -> Column:
    """A text and all texts that leave out one of its characters."""
    size = F.length(c)
    shorter = F.transform(F.sequence(F.lit(1), size), lambda k: F.concat(
        F.substring(c, F.lit(1), k - 1), F.substring(c, k + 1, size)))
    return F.array_distinct(F.concat(F.array(F.col(c)), F.when(size > 0, shorter).otherwise(F.array(F.lit("")))))


def _neighbours_swapped(a: str, b: str) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    size = F.length(a)
    return F.when(size > 1, F.exists(F.sequence(F.lit(1), size - 1), lambda k: F.concat(
        F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)),
        F.substring(a, k + 2, size)) == F.col(b))).otherwise(False)


def symbol_suggestions(watchlist: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Vendor symbols one typing error away from watchlist entries that match none:
    a character inserted, deleted or replaced, or two neighbours swapped.

    Texts one error apart become equal when each leaves out at most one character.
    So both sides are joined on these shorter texts, a few for each symbol, and
    only pairs that share one are compared.
    """
    unmatched = watchlist_resolution(watchlist, deliveries).where("rule = 'unmatched'").select(
        "symbol", normalized_symbol("symbol").alias("typed")).where("symbol is not null")
    vendor = deliveries.select(F.col("symbol").alias("suggestion")).where("suggestion is not null").distinct()
    typed = unmatched.withColumn("rest", F.explode(_without_one("typed")))
    pairs = typed.join(vendor.withColumn("rest", F.explode(_without_one("suggestion"))), "rest")
    one_error = (F.levenshtein("typed", "suggestion") == 1) | (
        (F.col("typed") != F.col("suggestion")) & _neighbours_swapped("typed", "suggestion"))
    return pairs.where(one_error).select("symbol", "suggestion").distinct()


# ---------------------------------------------------------------- splits

#: Days that may lie between two bars that are compared.
MAX_GAP_DAYS = 7
#: Prices below this are too coarse to tell a split.
MIN_PRICE = 0.10
RATIO_TOLERANCE = 0.1


def unreported_splits(bars: DataFrame, as_of: dt.datetime | str, ratios: list[float]) -> DataFrame:
    """Sessions whose open and close both stand to the close before them as after a
    split by one of ``ratios`` (2 is two-for-one), though no delivery reports one
    since that close."""
    usable = [is_finite(c) & (F.col(c) >= MIN_PRICE) for c in ("open", "close")]
    before = Window.partitionBy("symbol").orderBy("trade_date")
    rows = bar_store(bars, as_of).where(usable[0] & usable[1]).select(
        "symbol", "trade_date", F.lag("trade_date").over(before).alias("previous_date"),
        F.lag("close").over(before).alias("previous_close"), "open", "close")

    def fits(ratio: Column) -> Column:
        return ((F.abs(F.col("previous_close") / F.col("open") - ratio) <= RATIO_TOLERANCE * ratio)
                & (F.abs(F.col("previous_close") / F.col("close") - ratio) <= RATIO_TOLERANCE * ratio))

    known = F.array(*[F.lit(float(r)) for r in sorted(set(ratios))])
    best = F.array_min(F.transform(F.filter(known, fits), lambda r: F.struct(
        F.abs(F.col("previous_close") / F.col("close") / r - 1).alias("off"), r.alias("ratio"))))
    near = F.datediff("trade_date", "previous_date") <= MAX_GAP_DAYS
    jumps = rows.where(near).withColumn("ratio", best["ratio"]).where("ratio is not null")
    reported = landed_by(bars, as_of).where("stock_splits > 0 and not isnan(stock_splits)").select(
        F.col("symbol").alias("_symbol"), F.col("trade_date").alias("_split_date")).distinct()
    explained = ((F.col("symbol") == F.col("_symbol")) & (F.col("_split_date") > F.col("previous_date"))
                 & (F.col("_split_date") <= F.col("trade_date")))
    return jumps.join(reported, explained, "left_anti")


# ---------------------------------------------------------------- ticks

#: Rows before and after a bar that its prices are compared with.
NEIGHBOURS = 10


def _median(values: Column) -> Column:
    """The middle of an array without nulls, or the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2


def judged_ticks(bars: DataFrame) -> DataFrame:
    """Bars with the ``median`` close of the rows around them, the median
    ``deviation`` from it, and ``bad``: the fields whose price lies far outside.

    A frame holds at most 21 closes, so sorting it as an array costs no more than
    keeping an order statistic would. Rows without a close are not judged.
    """
    prices = bars.withColumns({c: F.when(is_finite(c), F.col(c)) for c in PRICES})
    around = Window.partitionBy("ticker", F.col("close").isNull()).orderBy("date").rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    framed = prices.withColumn("_closes", F.collect_list("close").over(around))
    framed = framed.withColumn("median", F.when(F.col("close").isNotNull(), _median(F.col("_closes"))))
    framed = framed.withColumn("deviation", _median(F.transform("_closes", lambda c: F.abs(c - F.col("median")))))
    limit = 10 * F.col("deviation") + 0.2 * F.abs("median") + 0.01
    fields = F.array(*[F.when(F.abs(F.col(c) - F.col("median")) > limit, F.struct(
        F.lit(c).alias("field"), F.col(c).alias("price"))) for c in PRICES])
    return framed.withColumn("bad", F.array_compact(fields)).drop("_closes")


def bad_ticks(judged: DataFrame) -> DataFrame:
    """One row per bad price."""
    return judged.withColumn("_bad", F.explode("bad")).select("ticker", "date", "_bad.field", "_bad.price", "median", "deviation")
