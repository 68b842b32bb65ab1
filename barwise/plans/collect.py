"""Collection: adjusted daily bars of the watchlist over a lookback window.

``collect_bars`` is the lazy plan; ``run_collect`` adds the sinks: one folder
per ticker (named by its file symbol) plus one whole-table output, a report
of watchlist symbols without bars, and nothing written at all when no symbol
has bars, so an earlier good output is never replaced by an empty one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.calendar import timestamp_lit, utc_date
from barwise.functions.symbols import file_symbol
from barwise.operators.adjust import adjust_prices
from barwise.plans.sinks import CSV_OPTIONS
from barwise.operators.latest import (
    bar_store, date_between, in_symbols, landed_by, latest_per_key)

LOOKBACK_DAYS = 730


def collection_window(as_of: dt.datetime | str, lookback_days: int = LOOKBACK_DAYS):
    """[date(T) - lookback, date(T)): start inclusive, end exclusive."""
    end = utc_date(as_of)
    return end - dt.timedelta(days=lookback_days), end


def collect_bars(watchlist: DataFrame, bars: DataFrame, as_of: dt.datetime | str,
                 lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Adjusted bars of the watchlist symbols as the vendor knew them at T.

    The date and landing filters reach the Parquet scan; the watchlist is a
    semi join (broadcast once its measured size is small); the newest copy per
    key is a partial aggregate. Nothing is cleaned.
    """
    return collect_range(watchlist, bars, *collection_window(as_of, lookback_days), as_of)


def collect_range(symbols: DataFrame, bars: DataFrame, start: dt.date, end: dt.date,
                  as_of: dt.datetime | str) -> DataFrame:
    """As ``collect_bars``, for the symbols in the first column of ``symbols``
    and trade dates from ``start`` up to but not including ``end``."""
    scoped = in_symbols(bars.where(date_between("trade_date", start, end)), symbols)
    latest = bar_store(scoped, as_of)
    adjusted = adjust_prices(latest)
    return adjusted.select(
        F.col("trade_date").alias("date"), F.col("symbol").alias("ticker"),
        "open", "high", "low", "close", "volume")


def missing_symbols(watchlist: DataFrame, deliveries: DataFrame, bars: DataFrame,
                    as_of: dt.datetime | str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Watchlist symbols with no collected bar, with their latest request.

    Matching is exact; a symbol typed with other case or spaces has no bars.
    """
    start, end = collection_window(as_of, lookback_days)
    landed = (landed_by(bars, as_of)
              .where(date_between("trade_date", start, end))
              .select("symbol").distinct())
    absent = watchlist.select("symbol").join(landed, "symbol", "left_anti")
    asked = deliveries.where(F.col("requested_at") <= timestamp_lit(as_of))
    last = latest_per_key(
        asked, ["symbol"], ["requested_at", "delivery_id"], ["status", "error_text"])
    counts = asked.groupBy("symbol").agg(F.count(F.lit(1)).alias("requests"))
    return (absent.join(last, "symbol", "left").join(counts, "symbol", "left")
            .select("symbol", F.col("status").alias("last_status"),
                    F.col("error_text").alias("last_error"),
                    F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")))


@dataclass
class CollectResult:
    rows: int
    bars: DataFrame | None
    missing: DataFrame
    table_path: str | None
    per_ticker_path: str | None


def write_per_ticker(collected: DataFrame, per_ticker_path: str) -> None:
    """One CSV folder per file symbol, with header.

    Folders are replaced with dynamic partition overwrite, so the folders of
    tickers absent from this run are left untouched. A ticker holds at most
    one row per session, so each folder is small whatever the data volume.
    """
    (collected.withColumn("symbol", file_symbol("ticker"))
     .repartition("symbol")
     .sortWithinPartitions("symbol", "ticker", "date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol")
     .options(**CSV_OPTIONS)
     .csv(per_ticker_path))


def stage(spark, df: DataFrame, staging_path: str) -> DataFrame | None:
    """Write ``df`` once to a staging folder and return it read back, or None
    when it has no rows.

    Checking emptiness before writing would run the plan twice (an emptiness
    check over an aggregate still finishes its whole map stage, i.e. a scan
    of the landed data); checking the staged copy costs one small read, and
    the final outputs are only replaced when there is something to put there.
    """
    df.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    return None if staged.isEmpty() else staged


def run_collect(spark, watchlist: DataFrame, deliveries: DataFrame, bars: DataFrame,
                as_of, table_path: str, per_ticker_path: str,
                lookback_days: int = LOOKBACK_DAYS,
                staging_path: str | None = None) -> CollectResult:
    """Collect, write, and report. Writes nothing when no symbol has bars.

    The collection is staged first (by default beside ``table_path``, in a
    folder this function owns) so the landed data is read once.
    """
    collected = collect_bars(watchlist, bars, as_of, lookback_days)
    missing = missing_symbols(watchlist, deliveries, bars, as_of, lookback_days)
    staged = stage(spark, collected, staging_path or table_path.rstrip("/") + "_staging")
    if staged is None:
        return CollectResult(0, None, missing, None, None)
    staged.write.mode("overwrite").parquet(table_path)
    stored = spark.read.parquet(table_path)
    write_per_ticker(stored, per_ticker_path)
    return CollectResult(stored.count(), stored, missing, table_path, per_ticker_path)
