"""What is still to be requested from the vendor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.calendar import business_days_between
from barwise.operators.latest import in_symbols, landed_by
from barwise.plans.collect import LOOKBACK_DAYS, collection_window


def fetch_plan(watchlist: DataFrame, deliveries: DataFrame, as_of: dt.datetime | str,
               lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per watchlist symbol, the runs of days in the collection window that no
    successful delivery covers; runs without a weekday are left out.

    Ranges are first reduced to the longest one per symbol and first day, so a
    symbol has at most one row per day of the window, however often it was polled.
    """
    start, end = collection_window(as_of, lookback_days)
    landed = in_symbols(landed_by(deliveries, as_of).where(F.col("status") == "ok"), watchlist)
    covered = landed.select(
        "symbol", F.greatest("range_start", F.lit(start)).alias("first"),
        F.least("range_end", F.lit(end)).alias("until")).where("first < until")
    # An empty range at the window's end closes the last gap of every symbol.
    closing = watchlist.where("symbol is not null").select(
        "symbol", F.lit(end).alias("first"), F.lit(end).alias("until"))
    ranges = covered.unionByName(closing).groupBy("symbol", "first").agg(F.max("until").alias("until"))
    earlier = Window.partitionBy("symbol").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    gaps = ranges.select("symbol", F.coalesce(F.max("until").over(earlier), F.lit(start)).alias("request_start"),
                         F.col("first").alias("request_end"))
    return gaps.withColumn("weekdays", business_days_between("request_start", "request_end")).where("weekdays > 0")
