"""Comparisons between sources of the same bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.clean import first_per_key


def csv_vendor_diff(parsed_csv: DataFrame, store: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Closes parsed from CSV files against the vendor's latest raw closes.

    The CSV side keeps, per (ticker, date), the line with the smallest
    (file_name, line_no); pairs are reported when exactly one close is NULL
    or both differ by more than ``tolerance``.
    """
    csv = first_per_key(
        parsed_csv.select("ticker", "date", "file_name", "line_no", "close"),
        ["file_name", "line_no"])
    vendor = store.select(F.col("symbol").alias("ticker"), F.col("trade_date").alias("date"),
                          F.col("close").alias("vendor_close"))
    j = csv.withColumnRenamed("close", "csv_close").join(vendor, ["ticker", "date"])
    a, b = F.col("csv_close"), F.col("vendor_close")
    diff = F.abs(a - b)
    report = (a.isNull() & b.isNotNull()) | (a.isNotNull() & b.isNull()) | (diff > tolerance)
    return j.where(report).select("ticker", "date", "csv_close", "vendor_close",
                                  diff.alias("abs_diff"), "file_name", "line_no")
