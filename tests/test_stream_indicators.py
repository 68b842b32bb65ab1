"""Indicators from kept state against those computed from all bars."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from barwise import jobs
from barwise.schema import FEATURE_COLUMNS, VENDOR_BAR_SCHEMA
from barwise.sources import tables
from barwise.streaming.indicators import changes_batch, current_indicators, indicator_changes
from barwise.streaming.runner import kept_in_rocksdb, read_stream, run_available


def close_to(a, b) -> bool:
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)


def assert_same_features(found, wanted) -> None:
    found, wanted = ({(r["ticker"], r["date"]): tuple(r[c] for c in FEATURE_COLUMNS) for r in df.collect()} for df in (found, wanted))
    assert found.keys() == wanted.keys()
    for key, row in wanted.items():
        assert all(close_to(a, b) for a, b in zip(found[key], row)), key


@pytest.fixture()
def landing(spark, scratch_dir):
    """Lands bars as one file each time and runs the stream over what is new."""
    folder = os.path.join(scratch_dir, "landing")

    def land(bars, watchlist, as_of=jobs.AS_OF):
        bars.coalesce(1).write.mode("append").parquet(os.path.join(folder, "vendor_bars.parquet"))
        stream = read_stream(spark, folder, "vendor_bars", VENDOR_BAR_SCHEMA, max_files_per_trigger=1)
        with kept_in_rocksdb(spark):
            run_available(indicator_changes(stream, watchlist, as_of), changes_batch(f"{scratch_dir}/changes"),
                          f"{scratch_dir}/checkpoint", output_mode="update")
        return current_indicators(spark, f"{scratch_dir}/changes")

    return land


def test_any_order_of_arrival_ends_in_the_same_table(spark, odd_dir, landing):
    bars, watchlist = tables.vendor_bars(spark, odd_dir), tables.watchlist(spark, odd_dir)
    for part in (2, 0, 1):
        found = landing(bars.where(F.pmod(F.xxhash64("delivery_id"), F.lit(3)) == part), watchlist)
    assert_same_features(found, jobs.features(spark, odd_dir))


def bar(spark, day: str, close: float | None, delivery: int, volume: int | None = 9):
    given = {"symbol": "AB", "trade_date": day, "delivery_id": str(delivery), "seq_in_delivery": "1",
             "received_at": f"2026-12-{delivery:02d} 10:00:00", "open": 2, "high": 3, "low": 1, "close": close,
             "adj_close": close, "volume": volume}
    return spark.range(1).select(*[F.lit(given.get(f.name)).cast(f.dataType).alias(f.name) for f in VENDOR_BAR_SCHEMA])


def test_a_bar_in_order_gives_one_row_and_a_late_one_all_that_depend_on_it(spark, scratch_dir, landing):
    watchlist = spark.createDataFrame([("AB",)], "symbol string")

    def rows_of_last_batch() -> list:
        changes = spark.read.parquet(f"{scratch_dir}/changes")
        last = changes.where(F.col("batch_id") == changes.agg(F.max("batch_id")).first()[0])
        return sorted((str(r["date"])[8:], r["close"], r["gone"]) for r in last.collect())

    big = 2 ** 60 + 1
    landing(bar(spark, "2026-11-02", 4.0, 1).union(bar(spark, "2026-11-04", 5.0, 1)), watchlist)
    landing(bar(spark, "2026-11-05", 6.0, 2, big), watchlist)
    assert rows_of_last_batch() == [("05", 6.0, False)]
    landing(bar(spark, "2026-11-03", 4.5, 3), watchlist)
    assert rows_of_last_batch() == [("03", 4.5, False), ("04", 5.0, False), ("05", 6.0, False)]
    # An older delivery changes nothing; a newer one may take a close away.
    landing(bar(spark, "2026-11-04", 7.0, 0 + 1), watchlist)
    found = landing(bar(spark, "2026-11-04", None, 4), watchlist)
    assert rows_of_last_batch() == [("04", None, True), ("05", 6.0, False)]
    found = {str(r["date"])[8:]: r for r in found.collect()}
    assert sorted(found) == ["02", "03", "05"] and found["05"]["volume"] == big
    assert close_to(found["05"]["cumulative_return"], 0.5) and close_to(found["05"]["daily_return"], 6 / 4.5 - 1)
