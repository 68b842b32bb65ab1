"""Streams of landed vendor bars: the latest-bar store, the quarantine and
the feature table, each kept current micro-batch by micro-batch.

The store and the feature table share one layout: versioned tables with one part
per hash bucket of the symbol. A micro-batch reads and rewrites only the buckets
its symbols fall in, so the work per batch follows the batch, not the history. A
batch stopped halfway leaves both tables as they were and is run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.adjust import adjust_prices
from barwise.operators.clean import drop_incomplete
from barwise.operators.features import add_features
from barwise.operators.latest import date_between, in_symbols
from barwise.operators.quality import VENDOR_COLUMNS, quarantine_rule
from barwise.plans.collect import LOOKBACK_DAYS, collection_window
from barwise.plans.store import merge_into_store, read_store, write_buckets
from barwise.plans.versions import VersionedTables
from barwise.schema import FEATURE_SCHEMA
from barwise.session import computed_once
from barwise.streaming.runner import earlier_batches, read_once, write_batch_partition

FEATURES = "stocks_features"


def latest_bars_batch(store_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_into_store(batch.sparkSession, batch, store_path)
    return read_once(handle)


def collect_from_store(store: DataFrame, watchlist: DataFrame, as_of,
                       lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """collect_bars over store rows, which are already the newest per key."""
    start, end = collection_window(as_of, lookback_days)
    scoped = in_symbols(store.where(date_between("trade_date", start, end)), watchlist)
    adjusted = adjust_prices(scoped)
    return adjusted.select(
        F.col("trade_date").alias("date"), F.col("symbol").alias("ticker"),
        "open", "high", "low", "close", "volume")


def features_batch(store_path: str, features_path: str, watchlist: DataFrame,
                   as_of: dt.datetime | str):
    """Merge the batch into the store, then recompute the features of every
    ticker in the touched buckets from the store and replace those buckets.

    A late or corrected bar changes its ticker's history, and every later
    rolling or cumulative value with it; recomputing the ticker's whole
    window keeps the table equal to a batch recomputation.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        touched = merge_into_store(spark, batch, store_path)
        collected = collect_from_store(read_store(spark, store_path, touched), watchlist, as_of)
        write_buckets(VersionedTables(spark, features_path), FEATURES, add_features(drop_incomplete(collected)),
                      "ticker", "date", touched)
    return read_once(handle)


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    return VersionedTables(spark, features_path).read(FEATURES, FEATURE_SCHEMA)


QUARANTINE_SCHEMA = ("delivery_id long, seq_in_delivery int, symbol string, "
                     "trade_date date, reason string, batch_id long")


def quarantine_batch(deliveries: DataFrame, accepted_path: str, quarantined_path: str,
                     seen_path: str):
    """Judge a batch by the quarantine rules; identical rows already seen in
    an earlier batch, and later copies within the batch, are exact copies.

    The ids of the rows judged so far, with a hash of all their columns, are
    kept per batch in ``seen_path`` and joined, so each micro-batch's outputs
    depend only on earlier batches and a replay rewrites the same partitions.
    Rows are judged once for all three tables.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        grouped = (batch.groupBy(*VENDOR_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
                   .withColumn("row_hash", F.xxhash64(*VENDOR_COLUMNS)))
        seen = earlier_batches(spark, seen_path, batch_id,
                               "delivery_id long, seq_in_delivery int, row_hash long, batch_id long")
        keys = ["delivery_id", "seq_in_delivery", "row_hash"]
        marked = grouped.join(seen.select(*keys).distinct().withColumn("_seen", F.lit(True)), keys, "left")
        ranges = deliveries.select(F.col("delivery_id").alias("_delivery"), "range_start", "range_end",
                                   F.lit(True).alias("_known"))
        is_new = F.col("_seen").isNull()
        rule = F.when(is_new, quarantine_rule(F.coalesce(F.col("_known"), F.lit(False)))).otherwise(F.lit("exact_copy"))
        # Only new rows are judged by their delivery.
        judged = (marked.join(ranges, (F.col("delivery_id") == F.col("_delivery")) & is_new, "left")
                  .select(*VENDOR_COLUMNS, "row_hash", "_copies", "_seen", rule.alias("_rule")))
        # The first copy of a row has the reason found, if any; all others are exact copies.
        reasons = F.concat(F.array_compact(F.array("_rule")),
                           F.array_repeat(F.lit("exact_copy"), (F.col("_copies") - 1).cast("int")))
        with computed_once(judged):
            accepted = judged.where(F.col("_rule").isNull()).select(*VENDOR_COLUMNS)
            quarantined = judged.where(F.col("_rule").isNotNull() | (F.col("_copies") > 1)).select(
                "delivery_id", "seq_in_delivery", "symbol", "trade_date", F.explode(reasons).alias("reason"))
            write_batch_partition(accepted, accepted_path, batch_id)
            write_batch_partition(quarantined, quarantined_path, batch_id)
            write_batch_partition(judged.where(is_new).select(*keys), seen_path, batch_id)
    return read_once(handle)
