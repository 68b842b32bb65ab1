"""Readers for the landed tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy and
select only the columns an operator uses, so Catalyst prunes the scan and
pushes filters on ``received_at``, ``trade_date`` and ``symbol`` into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("watchlist", "deliveries", "vendor_bars", "csv_lines")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def vendor_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_bars")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")
