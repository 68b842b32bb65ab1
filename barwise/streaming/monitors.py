"""Hourly monitors over streams of delivery requests and landed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.quality import DAY_SECONDS, seconds_between
from barwise.streaming.runner import write_batch_partition


def hourly(col: str):
    """Start of the one-hour tumbling window holding ``col`` (UTC)."""
    return F.window(F.col(col), "1 hour").start


def delivery_monitor_counts(deliveries: DataFrame) -> DataFrame:
    """Stateful streaming aggregation: requests, landed and late per hour of
    request time and status. No watermark is set, so a request arriving late
    in the stream still counts in its own hour; the state is one small row
    per (hour, status)."""
    late = F.col("received_at").isNotNull() & (
        seconds_between("requested_at", "received_at") > DAY_SECONDS)
    return deliveries.groupBy(hourly("requested_at").alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("received_at").alias("landed"),
        F.count_if(late).alias("late"))


def replace_table_batch(path: str):
    """foreachBatch sink for a complete-mode aggregation: each batch carries
    the whole current result and replaces the table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handle


PARTIAL_ARRIVALS = ("window_start timestamp, symbol string, delivery_id long, "
                    "rows long, batch_id long")


def arrivals_batch(partial_path: str):
    """Per micro-batch, rows per (hour of landing, symbol, delivery) go to
    the batch's own partition; distinct counts are taken over all partitions
    when the result is read, so out-of-order rows still count in their hour
    and nothing is counted twice after a replay."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(hourly("received_at").alias("window_start"),
                                "symbol", "delivery_id").agg(F.count(F.lit(1)).alias("rows"))
        write_batch_partition(partial, partial_path, batch_id)
    return handle


def arrivals_result(partial: DataFrame) -> DataFrame:
    return partial.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("delivery_id").alias("deliveries"))
