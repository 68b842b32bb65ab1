"""Jobs over a chosen list of symbols, a fixed adjustment date, the published
table and the dashboard table. Bars and actions are made up where stated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise import jobs
from barwise.operators.history import adjust_to_date
from barwise.plans.requests import fetch_plan


def test_prices_move_by_actions_between_bar_and_date(spark):
    # Made up: a two-for-one split on the 3rd and a dividend of a tenth on the 5th.
    rows = [(2, 20.0, 0.0, 0.0), (3, 10.0, 0.0, 2.0), (4, 10.0, None, None), (5, 9.0, 1.0, 0.0)]
    table = spark.createDataFrame(rows, "d int, close double, dividends double, stock_splits double")
    bars = table.select(F.lit("AB").alias("symbol"), F.make_date(F.lit(2024), F.lit(1), "d").alias("trade_date"), "dividends",
                        "stock_splits", *[F.col("close").alias(c) for c in ("open", "high", "low", "close")], F.lit(5).alias("volume"))

    def closes(day):
        return [r["close"] for r in adjust_to_date(bars, dt.date(2024, 1, day)).orderBy("date").collect()]

    assert closes(9) == pytest.approx([9.0, 9.0, 9.0, 9.0])
    assert closes(3) == pytest.approx([10.0, 10.0, 10.0, 10.0])
    assert closes(1) == pytest.approx([20.0, 20.0, 20.0, 20.0])


def test_requests_fill_the_gaps_between_deliveries(spark):
    # Made up: ranges that overlap, touch, are reversed, failed or land too late.
    watchlist = spark.createDataFrame([("AB",), ("new",)], "symbol string")
    ranges = [("AB", "2026-01-05", "2026-01-08", "ok", "2026-01-08"), ("AB", "2026-01-06", "2026-01-07", "ok", "2026-01-08"),
              ("AB", "2026-01-08", "2026-01-10", "ok", "2026-01-10"), ("AB", "2026-01-20", "2026-01-12", "ok", "2026-01-12"),
              ("AB", "2026-01-12", "2026-01-14", "error", None), ("AB", "2026-01-12", "2026-01-14", "ok", "2026-02-01")]
    deliveries = spark.createDataFrame(ranges, "symbol string, range_start string, range_end string, status string, received_at string")
    deliveries = deliveries.withColumns({"range_start": F.to_date("range_start"), "range_end": F.to_date("range_end"),
                                         "received_at": F.to_timestamp("received_at")})
    found = fetch_plan(watchlist, deliveries, "2026-01-15T00:00:00Z", lookback_days=12)
    assert {(r[0], str(r[1]), str(r[2]), r[3]) for r in found.collect()} == {
        ("AB", "2026-01-10", "2026-01-15", 3), ("new", "2026-01-03", "2026-01-15", 8)}


def test_a_chosen_list_gives_its_own_rows(spark, small_dir):
    every = jobs.features(spark, small_dir)
    ticker = every.select("ticker").first()[0]
    got = jobs.symbol_range_features(spark, small_dir, [ticker, None, ticker, "none such"])
    assert sorted(got.collect()) == sorted(every.where(F.col("ticker") == ticker).collect())
    assert jobs.symbol_range_features(spark, small_dir, []).count() == 0
