"""Releases: the raw, feature and forecast tables of one run, published together."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.calendar import timestamp_lit, to_utc
from barwise.operators.clean import drop_incomplete
from barwise.operators.features import add_features
from barwise.operators.forecast import forecast_table
from barwise.plans.versions import VersionedTables
from barwise.schema import FEATURE_SCHEMA, FORECAST_SCHEMA, RAW_SCHEMA

TABLES = {"stocks_raw": RAW_SCHEMA, "stocks_features": FEATURE_SCHEMA, "stocks_forecast": FORECAST_SCHEMA}


def release_label(as_of: dt.datetime | str) -> str:
    return to_utc(as_of).isoformat()


def release_run(tables: VersionedTables, bars: DataFrame, as_of: dt.datetime | str) -> bool:
    """Publish the collected ``bars`` of one instant, their features and forecasts.
    Readers get all three tables at once, or none if the run stops earlier. Without
    bars nothing is released. A second run of an instant replaces its release."""
    release = tables.begin(release_label(as_of))
    raw = release.add("stocks_raw", bars)
    if not release.rows["stocks_raw"]:
        return False
    features = release.add("stocks_features", add_features(drop_incomplete(raw)))
    release.add("stocks_forecast", forecast_table(features.select("date", "ticker", "close")))
    release.commit()
    return True


def released(tables: VersionedTables, instants: list[dt.datetime | str]) -> DataFrame:
    """Rows and tickers of each table of the releases of these instants, counted in
    the stored tables; ``current`` marks the release that readers get by default."""
    log = tables.log()
    last = log.agg(F.max_by("label", "version")).first()[0]
    made = {r[0] for r in log.select("label").distinct().collect()}
    counts = [
        tables.read(name, schema, label=label).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers"))
        .select(timestamp_lit(label).alias("as_of"), F.lit(name).alias("table_name"), "rows", "tickers",
                F.lit(label == last).alias("current"))
        for label in sorted({release_label(t) for t in instants} & made) for name, schema in TABLES.items()]
    if not counts:
        return tables.spark.createDataFrame([], "as_of timestamp, table_name string, rows long, tickers long, current boolean")
    return reduce(DataFrame.unionByName, counts)
