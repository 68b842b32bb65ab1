"""Bars adjusted to one fixed date by the reported splits and dividends.

The vendor restates its adjusted closes with every new action. Prices adjusted
here depend on the actions between a bar and the fixed date only, so what was
computed once stays as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import finite_or_null, safe_div
from barwise.operators.latest import NEWEST_FIRST_KEYS, landed_by, order_key
from barwise.schema import BAR_VALUE_COLUMNS, PRICE_COLUMNS, RAW_COLUMNS


def bars_with_actions(bars: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The latest bar per symbol and session, with the actions of the latest
    delivery that reports any: some feeds leave them out."""
    landed = landed_by(bars, as_of).withColumn("_order", order_key(bars, NEWEST_FIRST_KEYS))
    reporting = F.when(F.col("dividends").isNotNull(), F.col("_order"))
    newest = landed.groupBy("symbol", "trade_date").agg(
        *[F.max_by(c, "_order").alias(c) for c in BAR_VALUE_COLUMNS],
        *[F.max_by(F.col(c), reporting).alias(c) for c in ("dividends", "stock_splits")])
    return newest.withColumns({c: finite_or_null(c) for c in PRICE_COLUMNS})


def _usable(term: Column) -> Column:
    """1 for a term that is missing, infinite or not positive."""
    return F.when(finite_or_null(term) > 0, term).otherwise(1.0)


def adjust_to_date(bars: DataFrame, day: dt.date) -> DataFrame:
    """Raw bars of the output of ``bars_with_actions`` in prices of ``day``.

    With P(d) the product of all ratios up to d, a bar's factor is P(day) / P(d),
    for bars before and after ``day`` alike.
    """
    by_symbol = Window.partitionBy("symbol")
    by_date = by_symbol.orderBy("trade_date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(earlier)
    rated = bars.withColumn("_previous", previous).withColumn(
        "_ratio", _usable(safe_div(F.lit(1.0), "stock_splits")) * _usable(1 - safe_div("dividends", "_previous")))
    here = F.product("_ratio").over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    there = F.product(F.when(F.col("trade_date") <= F.lit(day), F.col("_ratio")).otherwise(1.0)).over(by_symbol)
    rated = rated.withColumn("_factor", there / here)
    return rated.withColumns({c: F.col(c) * F.col("_factor") for c in PRICE_COLUMNS}).select(
        F.col("trade_date").alias("date"), F.col("symbol").alias("ticker"), *RAW_COLUMNS[2:])
