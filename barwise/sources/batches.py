"""Downloads that asked for many symbols at once.

A download has a header of (field, symbol) pairs and one row of cells per
session, in the order of the header.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.calendar import timestamp_lit
from barwise.functions.numeric import finite_or_null
from barwise.operators.latest import landed_by
from barwise.schema import BAR_VALUE_COLUMNS, PRICE_COLUMNS


def batch_bars(downloads: DataFrame, rows: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row per download, symbol and session with a price or a volume.

    The header becomes one row per symbol that says where its fields are, so
    cells are picked by position and never turned into rows of their own.
    """
    entries = landed_by(downloads, as_of).select("batch_id", "received_at", F.posexplode("header").alias("place", "entry"))
    field = F.replace(F.lower("entry.field"), F.lit(" "), F.lit("_"))
    places = entries.where("entry.symbol is not null").groupBy(
        "batch_id", "received_at", F.col("entry.symbol").alias("ticker")).agg(
        *[F.min(F.when(field == name, F.col("place"))).alias(f"{name}_at") for name in BAR_VALUE_COLUMNS])
    cell = {name: finite_or_null(F.get("cells", F.col(f"{name}_at"))) for name in BAR_VALUE_COLUMNS}
    volume = cell["volume"]
    bars = rows.join(places, "batch_id").select(
        "batch_id", "received_at", F.col("trade_date").alias("date"), "ticker",
        *[cell[name].alias(name) for name in PRICE_COLUMNS],
        F.when(volume == F.rint(volume), volume).try_cast("long").alias("volume"))
    return bars.where(F.coalesce(*BAR_VALUE_COLUMNS).isNotNull())


def symbols_without_bars(downloads: DataFrame, bars: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The symbols that each download asked for by ``as_of`` without getting a bar."""
    asked = downloads.where(F.col("requested_at") <= timestamp_lit(as_of)).select(
        "batch_id", F.explode(F.array_distinct("symbols")).alias("ticker"))
    return asked.join(bars.select("batch_id", "ticker"), ["batch_id", "ticker"], "left_anti")
