"""Stacking vendor bars with bars parsed from landed CSV files.

Arrival order: collected vendor rows come first, then CSV rows by
``(file_name, line_no)``. The order travels with the rows as sortable
columns, so deduplication is a keyed minimum and needs no global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.clean import KEY, drop_incomplete, first_per_key, vanished_keys
from barwise.operators.features import add_features
from barwise.schema import RAW_COLUMNS

ARRIVAL_ORDER = ["_src_rank", "_file_name", "_line_no"]


def union_bars(collected: DataFrame, parsed_csv: DataFrame) -> DataFrame:
    """All collected rows (source 'vendor') and all parsed CSV rows (source
    'csv'), aligned by name, with the arrival-order columns."""
    vendor = collected.select(
        *RAW_COLUMNS, F.lit("vendor").alias("source"),
        F.lit(0).alias("_src_rank"),
        F.lit(None).cast("string").alias("_file_name"),
        F.lit(None).cast("int").alias("_line_no"))
    csv = parsed_csv.select(
        *RAW_COLUMNS, F.lit("csv").alias("source"),
        F.lit(1).alias("_src_rank"),
        F.col("file_name").alias("_file_name"),
        F.col("line_no").alias("_line_no"))
    return vendor.unionByName(csv)


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(*ARRIVAL_ORDER)


def dedup_bars(stacked: DataFrame) -> DataFrame:
    """First row per (ticker, date) in arrival order, complete or not.

    Collected vendor rows come first and are already one per key, so they
    all survive untouched; only the CSV side is reduced to its first line per
    key. One full join then takes the vendor's bar where there is one and the
    file's where there is none, so the vendor side is read once, and it comes
    from its collection already partitioned by the key.
    """
    bar = F.struct(*[c for c in RAW_COLUMNS if c not in KEY], "source")
    vendor = stacked.where(F.col("_src_rank") == 0).select(*KEY, bar.alias("_vendor"))
    csv = first_per_key(stacked.where(F.col("_src_rank") == 1).drop("_src_rank"), ["_file_name", "_line_no"])
    both = vendor.join(csv.select(*KEY, bar.alias("_csv")), KEY, "full")
    first = both.select(*KEY, F.coalesce("_vendor", "_csv").alias("_first"))
    return first.select(*KEY, "_first.*").select(*RAW_COLUMNS, "source")


def combined_clean(stacked: DataFrame) -> DataFrame:
    """Deduplicated, then incomplete rows dropped."""
    return drop_incomplete(dedup_bars(stacked))


def combined_features(stacked: DataFrame) -> DataFrame:
    return add_features(combined_clean(stacked))


def combined_vanished_keys(stacked: DataFrame) -> DataFrame:
    return vanished_keys(stacked, ARRIVAL_ORDER)
