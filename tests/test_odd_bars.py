"""Rows that the landed tables seldom hold; all of them are made up here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise import jobs
from barwise.operators.adjust import adjust_prices
from barwise.operators.features import add_features
from barwise.operators.forecast import forecast_table
from barwise.plans import runs
from barwise.plans.collect import collect_bars
from barwise.schema import RAW_COLUMNS, VENDOR_BAR_SCHEMA
from barwise.sources.csv_lines import csv_rejects, parse_csv_files
from barwise.sources.vendor import wide_to_long
from barwise.streaming.bars import features_batch, read_features


def days(spark, closes, ticker="AB"):
    rows = [(k, ticker, c) for k, c in enumerate(closes)]
    table = spark.createDataFrame(rows, "k int, ticker string, close double")
    bars = table.select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("k")).alias("date"), "ticker",
                        *[F.col("close").alias(c) for c in ("open", "high", "low", "close")], F.lit(5).cast("long").alias("volume"))
    return bars.select(*RAW_COLUMNS)


def test_a_bar_adjusted_to_zero_counts_as_adjusted(spark):
    bar = spark.sql("SELECT 1D open, 2D high, 1D low, 2D close, 0D adj_close")
    assert tuple(adjust_prices(bar, flag="adjusted").first()) == (0.0, 0.0, 0.0, 0.0, True)


def test_tabs_are_white_space_and_large_volumes_are_rejected(spark):
    lines = ["date,ticker,open,high,low,close,volume", "2024-01-02,\tAB \t,1,1,1,1,5", "\t \t", "2024-01-03,AB,1,1,1,1," + "9" * 20]
    table = spark.createDataFrame([("f.csv", k + 1, x) for k, x in enumerate(lines)], "file_name string, line_no int, line string")
    assert [(r["ticker"], r["volume"]) for r in parse_csv_files(table).collect()] == [("AB", 5)]
    assert [(r["line_no"], r["reason"]) for r in csv_rejects(table).collect()] == [(4, "bad_volume")]


def test_infinite_closes_stay_out_of_results(spark):
    bars = days(spark, [10.0 + k % 3 for k in range(40)] + [math.inf] + [11.0] * 40)
    for row in add_features(bars).drop("open", "high", "low", "close").collect():
        assert all(not isinstance(v, float) or math.isfinite(v) for v in row)
    predicted = [r["predicted_close"] for r in forecast_table(bars.select("date", "ticker", "close")).collect()]
    assert predicted and all(p is not None and math.isfinite(p) for p in predicted)


def test_tickers_that_differ_by_case_stay_apart(spark):
    wide = spark.sql("SELECT DATE'2024-01-03' AS Date, map('AB', 1D, 'ab', 2D) AS Close, map('ab', 7L) AS Volume")
    assert {(r["ticker"], r["close"], r["volume"]) for r in wide_to_long(wide).collect()} == {("AB", 1.0, None), ("ab", 2.0, 7)}


@pytest.fixture()
def one_bar(spark):
    def make(delivery: int, close: float | None):
        given = {"symbol": "AB", "trade_date": "2026-12-10", "delivery_id": str(delivery), "seq_in_delivery": "1",
                 "received_at": f"2026-12-1{delivery} 10:00:00", "open": 1, "high": 1, "low": 1, "close": close, "adj_close": close,
                 "volume": 5}
        return spark.range(1).select(*[F.lit(given.get(f.name)).cast(f.dataType).alias(f.name) for f in VENDOR_BAR_SCHEMA])
    return make


def test_incremental_features_of_odd_bars_equal_a_full_run(spark, one_bar, scratch_dir):
    # Copies, a bar without a close, and bars without a symbol, delivery or landing time.
    bar = one_bar(1, 5.0)
    rows = bar.union(bar).union(one_bar(2, None).withColumn("symbol", F.lit("CD")))
    for column in ("symbol", "delivery_id", "received_at"):
        rows = rows.union(bar.withColumns({"trade_date": F.lit("2026-12-09").cast("date"), column: F.lit(None).cast(bar.schema[column].dataType)}))
    rows.write.parquet(f"{scratch_dir}/vendor_bars.parquet")
    spark.createDataFrame([("AB",), ("AB",), ("CD",), (None,)], "symbol string").write.parquet(f"{scratch_dir}/watchlist.parquet")
    for before in ("2026-12-01T00:00:00+00:00", jobs.AS_OF):
        found = jobs.incremental_features(spark, scratch_dir, before)
        wanted = jobs.transform_features(spark, scratch_dir).select(*found.columns)
        assert found.collect() == wanted.collect() and found.count() == 1


def test_a_restated_bar_reaches_days_already_written(spark, one_bar, scratch_dir):
    watchlist = spark.createDataFrame([("AB",)], "symbol string")
    path = f"{scratch_dir}/snapshots"
    for bars in (one_bar(1, 5.0), one_bar(1, 5.0).union(one_bar(5, 7.0))):
        runs.backfill(spark, watchlist, bars, "2026-12-14", "2026-12-17", path)
    closes = {str(r["as_of_date"]): r["close"] for r in runs.read_snapshots(spark, path).collect()}
    assert closes == {"2026-12-14": 5.0, "2026-12-15": 7.0, "2026-12-16": 7.0}


def test_a_restated_bar_reaches_days_after_an_empty_one(spark, one_bar, scratch_dir):
    watchlist, path = spark.createDataFrame([("AB",)], "symbol string"), f"{scratch_dir}/snapshots"
    for bars in (one_bar(1, 5.0), one_bar(1, 5.0).union(one_bar(5, 7.0))):
        # No bar has landed by the first day.
        runs.backfill(spark, watchlist, bars, "2026-12-10", "2026-12-16", path)
    closes = {str(r["as_of_date"]): r["close"] for r in runs.read_snapshots(spark, path).collect()}
    assert closes == {"2026-12-11": 5.0, "2026-12-14": 5.0, "2026-12-15": 7.0}


def test_snapshots_of_odd_bars_equal_a_collection_per_day(spark, one_bar):
    # Copies and restated bars, and some of unknown delivery that land before, between and after them.
    rows = one_bar(2, 5.0).union(one_bar(2, 5.0)).union(one_bar(4, math.nan)).union(one_bar(5, 7.0)).union(one_bar(6, None))
    for landed, session in ((1, 10), (3, 10), (7, 10), (5, 9), (1, 9), (3, 9)):
        rows = rows.union(one_bar(landed, 9.0).withColumns({
            "delivery_id": F.lit(None).cast("long"), "trade_date": F.lit(f"2026-12-{session:02}").cast("date")}))
    watchlist = spark.createDataFrame([("AB",), ("AB",), (None,)], "symbol string")
    days = [dt.date(2026, 12, d) for d in range(10, 19)]
    found = runs.snapshot_rows(watchlist, rows, days).collect()
    for day in days:
        wanted = collect_bars(watchlist, rows, f"{day}T23:59:59.999999+00:00").collect()
        assert sorted(map(str, (r[1:] for r in found if r["as_of_date"] == day))) == sorted(map(str, map(tuple, wanted)))
    assert len(found) == 16


def test_an_infinite_close_counts_as_missing(spark, one_bar):
    watchlist = spark.createDataFrame([("AB",)], "symbol string")
    for close in (math.inf, -math.inf, math.nan):
        row = collect_bars(watchlist, one_bar(1, close), "2026-12-31T00:00:00+00:00").first()
        assert row["close"] is None and row["open"] == 1.0


def test_an_infinite_last_close_leaves_one_row_per_date(spark):
    bars = days(spark, [10.0 + k % 3 for k in range(40)] + [math.inf])
    found = forecast_table(bars.select("date", "ticker", "close"))
    dates = [(r["date"], r["is_forecast"]) for r in found.collect()]
    assert len(dates) == len({d for d, _ in dates}) == 70 and sum(future for _, future in dates) == 30


def test_features_go_when_their_only_bar_loses_its_close(spark, one_bar, scratch_dir):
    watchlist = spark.createDataFrame([("AB",)], "symbol string")
    handle = features_batch(f"{scratch_dir}/store", f"{scratch_dir}/features", watchlist, "2026-12-31T00:00:00+00:00")
    for batch_id, (close, rows) in enumerate([(5.0, 1), (None, 0)]):
        handle(one_bar(batch_id + 1, close), batch_id)
        assert read_features(spark, f"{scratch_dir}/features").count() == rows


def test_fields_of_a_download_are_matched_without_a_search_per_ticker(spark):
    wide = spark.sql("""SELECT id AS n, DATE'2024-01-03' AS Date, map('B', 1D, 'A', 2D, 'C', NULL) AS Close,
                               map('D', 4L, 'A', 7L, 'B', NULL) AS Volume, CAST(NULL AS map<string,double>) AS Open FROM range(2)""")
    long = wide_to_long(wide)
    assert sorted((r["ticker"], r["close"], r["volume"], r["open"]) for r in long.collect()) == sorted(
        2 * [("A", 2.0, 7, None), ("B", 1.0, None, None), ("D", None, 4, None)], key=lambda r: r[0])
    assert "element_at" not in long._jdf.queryExecution().optimizedPlan().toString()
