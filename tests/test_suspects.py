"""Mistyped symbols, unreported splits, bad ticks and range profiles. All rows are
made up here, apart from the tables of the profile test."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barwise import jobs
from barwise.operators.profiles import range_profiles, session_summaries
from barwise.operators.suspects import bad_ticks, judged_ticks, symbol_suggestions, unreported_splits
from barwise.schema import RAW_SCHEMA, VENDOR_BAR_SCHEMA

DAY = dt.date(2026, 3, 2)


def test_one_typing_error_of_each_kind(spark):
    vendor = spark.createDataFrame([(s,) for s in ("PETR4.SA", "PETR3.SA", "VALE3.SA", "AAB1.SA", "ÉLAN3.SA", "PETR4.SA", "A.SA", "")],
                                   "symbol string")
    typed = {"PETR5": {"PETR4.SA", "PETR3.SA"}, " petr ": {"PETR4.SA", "PETR3.SA"}, "PTER4": {"PETR4.SA"}, "VVALE3": {"VALE3.SA"},
             "ALVE3": set(), "BAA1": set(), "ABA1": {"AAB1.SA"}, "ELAN3": {"ÉLAN3.SA"}, "PETR4": set(), "VALE3.SA": set(), "": set(), ".sa": {"A.SA"}}
    watchlist = spark.createDataFrame([(s,) for s in [*typed, None]], "symbol string")
    found = [(r["symbol"], r["suggestion"]) for r in symbol_suggestions(watchlist, vendor).collect()]
    assert sorted(found) == sorted((s, v) for s, wanted in typed.items() for v in wanted)


def vendor_bars(spark, rows):
    """Rows of (days after the first, open, close, reported split)."""
    made = [{"symbol": "AB", "trade_date": DAY + dt.timedelta(days=k), "open": o, "high": o, "low": o, "close": c, "adj_close": c,
             "volume": 1, "dividends": 0.0, "stock_splits": s, "delivery_id": 1, "seq_in_delivery": n,
             "received_at": dt.datetime(2026, 12, 1)} for n, (k, o, c, s) in enumerate(rows)]
    return spark.createDataFrame([tuple(m[f.name] for f in VENDOR_BAR_SCHEMA) for m in made], VENDOR_BAR_SCHEMA)


@pytest.mark.parametrize("rows, found", [
    ([(0, 20.0, 20.0, 0.0), (1, 10.1, 9.9, 0.0)], [2.0]),
    ([(0, 20.0, 20.0, 0.0), (1, 10.1, 9.9, 2.0)], []),
    ([(0, 20.0, 20.0, 0.0), (1, None, 9.9, 2.0), (2, 10.0, 10.0, 0.0)], []),
    ([(0, 20.0, 20.0, 2.0), (1, 10.1, 9.9, math.nan)], [2.0]),
    ([(0, 20.0, 20.0, 0.0), (8, 10.1, 9.9, 0.0)], []),
    ([(0, 2.0, 2.0, 0.0), (7, 20.1, 19.9, 0.0)], [0.1]),
    ([(0, 20.0, 20.0, 0.0), (1, 19.0, 10.0, 0.0)], []),
    ([(0, 0.18, 0.18, 0.0), (1, 0.09, 0.09, 0.0)], []),
])
def test_splits(spark, rows, found):
    jumps = unreported_splits(vendor_bars(spark, rows), "2026-12-31T00:00:00+00:00", [2.0, 0.1, 2.0, 10.0])
    assert [r["ratio"] for r in jumps.collect()] == found


def test_planted_spikes_are_found(spark):
    closes = [10 + k % 4 * 0.1 for k in range(60)]
    rows = [(DAY + dt.timedelta(days=k), t, c, c, c, c, 1) for t in ("A", "B") for k, c in enumerate(closes)]
    rows[20] = (*rows[20][:3], 30.0, 1.0, rows[20][5], 1)
    rows[40] = (*rows[40][:2], math.inf, 10.0, None, 100.0, 1)
    rows[50] = (*rows[50][:2], 99.0, 99.0, 99.0, None, 1)
    found = bad_ticks(judged_ticks(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    assert sorted((r["ticker"], (r["date"] - DAY).days, r["field"], r["price"]) for r in found) == [
        ("A", 20, "high", 30.0), ("A", 20, "low", 1.0), ("A", 40, "close", 100.0)]


def test_profiles_stay_within_their_error(spark, data_root):
    features = jobs.features(spark, f"{data_root}/sf0.01").cache()
    # More tickers than the tables have.
    many = features.withColumn("ticker", F.concat("ticker", (F.xxhash64("date", "ticker") % 40).cast("string")))
    months = [(dt.date(2026, m, 1), dt.date(2026, m + 1, 1)) for m in range(1, 9)]
    ranges = [*months, months[0], (months[0][0], months[-1][1]), (dt.date(2010, 1, 1), dt.date(2011, 1, 1))]
    profiles = {(r[0], r[1]): r for r in range_profiles(session_summaries(many), ranges).collect()}
    assert len(profiles) == len(set(ranges))
    assert sum(profiles[m]["rows"] for m in months) == profiles[months[0][0], months[-1][1]]["rows"] > 0
    rows = many.select("date", "ticker", "daily_return").collect()
    for (start, end), found in profiles.items():
        own = [r for r in rows if start <= r["date"] < end]
        exact = len({r["ticker"] for r in own})
        returns = sorted(r["daily_return"] for r in own if r["daily_return"] is not None)
        assert found["rows"] == len(own) and abs(found["tickers"] - exact) <= max(1, 0.05 * exact)
        ranks = Counter(returns)
        for name, p in (("return_p05", 0.05), ("return_p50", 0.5), ("return_p95", 0.95)):
            if not returns:
                assert found[name] is None
                continue
            first = returns.index(found[name]) + 1
            wanted, slack = math.ceil(p * len(returns)), max(1, 0.02 * len(returns))
            assert first - slack <= wanted <= first + ranks[found[name]] - 1 + slack
