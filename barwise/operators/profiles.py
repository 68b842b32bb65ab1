"""Profiles of date ranges from small summaries kept per session.

A summary holds the session's number of rows, a sketch of its tickers and a sketch
of its daily returns. Sketches of several sessions merge into the sketch of all,
so any range is profiled from its sessions' summaries; rows are not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^14 registers: the number of tickers is off by 0.8 % as a rule.
TICKER_SKETCH = 14
#: Ranks of quantiles are off by less than 0.5 %, at about 15 KB for a long range.
RETURN_SKETCH = 800
QUANTILES = {"return_p05": 0.05, "return_p50": 0.5, "return_p95": 0.95}


def session_summaries(features: DataFrame) -> DataFrame:
    """One summary per session of a feature table."""
    return features.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("ticker", TICKER_SKETCH).alias("tickers"),
        F.count("daily_return").alias("returns"),
        F.kll_sketch_agg_double("daily_return", RETURN_SKETCH).alias("return_sketch"))


def range_profiles(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Rows, distinct tickers and quantiles of daily returns for each range, from
    its first day up to but not including its last."""
    wanted = sorted(set(ranges))
    schema = "range_start date, range_end date"
    given = F.array(*[F.struct(F.lit(a).alias("range_start"), F.lit(b).alias("range_end")) for a, b in wanted])
    holding = F.filter(given, lambda r: (r["range_start"] <= F.col("date")) & (F.col("date") < r["range_end"]))
    merged = summaries.withColumn("range", F.explode(holding)).groupBy("range.range_start", "range.range_end").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("tickers"),
        F.sum("returns").alias("returns"),
        F.kll_merge_agg_double(F.when(F.col("returns") > 0, F.col("return_sketch")), RETURN_SKETCH).alias("return_sketch"))

    def quantile(p: float) -> Column:
        return F.when(F.col("returns") > 0, F.kll_sketch_get_quantile_double("return_sketch", F.lit(p)))

    every = summaries.sparkSession.createDataFrame(wanted, schema)
    return every.join(merged, ["range_start", "range_end"], "left").select(
        "range_start", "range_end", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("tickers", F.lit(0)).alias("tickers"),
        *[quantile(p).alias(name) for name, p in QUANTILES.items()])
