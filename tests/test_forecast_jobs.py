"""Every forecast job on made-up tickers of which two never changed their price."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise import jobs
from barwise.schema import VENDOR_BAR_SCHEMA

LAST = dt.date(2026, 12, 30)
# With these many sessions up to LAST, the equations of the fit follow from each other.
STILL = {"STILL3.SA": 490, "STILL4.SA": 290}


@pytest.fixture(scope="module")
def still_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("still"))
    days = [d for d in (LAST - dt.timedelta(k) for k in range(728)) if d.weekday() < 5]
    rows = []
    for delivery, (symbol, n) in enumerate({**STILL, "MOVES3.SA": 400}.items(), 1):
        for k, day in enumerate(days[:n]):
            price = 25.0 if symbol in STILL else 20.0 + k % 7
            landed = dt.datetime(day.year, day.month, day.day, 22, tzinfo=dt.timezone.utc)
            rows.append((symbol, day, price, price, price, price, price, 100, 0.0, 0.0, delivery, k, landed))
    spark.createDataFrame(rows, VENDOR_BAR_SCHEMA).write.parquet(f"{folder}/vendor_bars.parquet")
    listed = spark.createDataFrame([(s, s, "Energia") for s in (*STILL, "MOVES3.SA")], "symbol string, company string, sector string")
    listed.withColumn("added_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{folder}/watchlist.parquet")
    return folder


JOBS = [
    "dashboard_series",
    "calibrated_forecasts",
    "forecast_closes",
    "forecast_backtest",
    "forecast_components",
    "forecast_fit_quality",
    "forecast_refresh",
    "forecast_stored_features",
    "forecast_summary",
    "forecast_uncertainty",
    "future_forecasts",
    "table_releases",
    "ticker_models",
    "tune_forecasts",
]


@pytest.mark.parametrize("name", JOBS)
def test_tickers_that_never_moved_are_forecast(spark, still_dir, name):
    if name == "forecast_stored_features":
        jobs.publish_tables(spark, still_dir)
    out = getattr(jobs, name)(spark, still_dir)
    rows = out.collect()
    assert rows
    if "ticker" in out.columns:
        assert {r["ticker"] for r in rows} == {*STILL, "MOVES3.SA"}
