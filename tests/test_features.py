"""Indicators on small hand-made panels with known values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.operators.clean import clean_bars, cleaning_audit, drop_incomplete, first_per_key
from barwise.operators.features import add_features, rolling_volatility, volume_average
from barwise.schema import RAW_SCHEMA

D = dt.date

# Made-up bars: first rows, a weekend gap, a one-row ticker and zero closes.
SMALL_PANEL = [
    # ticker, date, high, low, close, volume
    ("AAAA3.SA", D(2024, 1, 2), 11.0, 10.0, 10.0, 100),
    ("AAAA3.SA", D(2024, 1, 3), 12.0, 10.0, 11.0, 200),
    ("AAAA3.SA", D(2024, 1, 4), 12.5, 10.0, 12.1, 300),
    ("AAAA3.SA", D(2024, 1, 5), 12.0, 9.6, 9.68, 0),
    ("AAAA3.SA", D(2024, 1, 8), 10.0, 8.0, 9.68, 400),
    ("BBBB4.SA", D(2024, 1, 3), 50.0, 50.0, 50.0, 0),
    ("ZERO3.SA", D(2024, 1, 2), 10.0, 10.0, 10.0, 0),
    ("ZERO3.SA", D(2024, 1, 3), 10.0, 0.0, 0.0, 0),
    ("ZERO3.SA", D(2024, 1, 4), 5.0, 5.0, 5.0, 30),
    ("ZERO3.SA", D(2024, 1, 5), 10.0, 10.0, 10.0, 10),
]

N = None
# ticker, date: ma, daily_return, cumulative_return, volatility_21d, volume_ma_21, volume_ratio, price_range_pct
EXPECTED = {
    ("AAAA3.SA", D(2024, 1, 2)): (10, N, N, N, 100, 1, 10),
    ("AAAA3.SA", D(2024, 1, 3)): (10.5, 0.1, 0.1, N, 150, 1.333333, 20),
    ("AAAA3.SA", D(2024, 1, 4)): (11.033333, 0.1, 0.21, 0, 200, 1.5, 25),
    ("AAAA3.SA", D(2024, 1, 5)): (10.695, -0.2, -0.032, 0.173205, 150, 0, 25),
    ("AAAA3.SA", D(2024, 1, 8)): (10.492, 0, -0.032, 0.141421, 200, 2, 25),
    ("BBBB4.SA", D(2024, 1, 3)): (50, N, N, N, 0, N, 0),
    ("ZERO3.SA", D(2024, 1, 2)): (10, N, N, N, 0, N, 0),
    ("ZERO3.SA", D(2024, 1, 3)): (5, -1, -1, N, 0, N, N),
    ("ZERO3.SA", D(2024, 1, 4)): (5, N, N, N, 10, 3, 0),
    ("ZERO3.SA", D(2024, 1, 5)): (6.25, 1, N, 1.414214, 10, 1, 0),
}


def bars_df(spark, rows):
    data = [(d, t, c, h, lo, c, v) for t, d, h, lo, c, v in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


def test_small_panel(spark):
    out = add_features(bars_df(spark, SMALL_PANEL)).collect()
    assert len(out) == len(EXPECTED)
    for r in out:
        ma, dr, cr, vol, vma, vr, pr = EXPECTED[(r["ticker"], r["date"])]
        got = (r["ma_7"], r["daily_return"], r["cumulative_return"], r["volatility_21d"],
               r["volume_ma_21"], r["volume_ratio"], r["price_range_pct"])
        for g, w in zip(got, (ma, dr, cr, vol, vma, vr, pr)):
            assert close_to(g, w), (r, got)
        assert close_to(r["ma_21"], ma) and close_to(r["ma_30"], ma)


RAMP = {  # i: ma_7, ma_21, ma_30, daily_return, cumulative_return, volatility_21d, volume_ma_21
    7: (4, 4, 4, 0.166667, 6, 0.313360, 400),
    8: (5, 4.5, 4.5, 0.142857, 7, 0.303145, 450),
    21: (18, 11, 11, 0.05, 20, 0.223486, 1100),
    22: (19, 12, 11.5, 0.047619, 21, 0.219731, 1200),
    23: (20, 13, 12, 0.045455, 22, 0.113074, 1300),
    30: (27, 20, 15.5, 0.034483, 29, 0.022303, 2000),
    31: (28, 21, 16.5, 0.033333, 30, 0.019544, 2100),
    40: (37, 30, 25.5, 0.025641, 39, 0.008168, 3000),
}


def test_ramp_frame_edges(spark):
    days, d = [], D(2024, 1, 1)
    while len(days) < 40:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    rows = [(D_, "RAMP3.SA", float(i), float(i + 1), float(i), float(i), 100 * i)
            for i, D_ in enumerate(days, start=1)]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {r["close"]: r for r in add_features(df).collect()}
    for i, want in RAMP.items():
        r = got[float(i)]
        vals = (r["ma_7"], r["ma_21"], r["ma_30"], r["daily_return"], r["cumulative_return"],
                r["volatility_21d"], r["volume_ma_21"])
        for g, w in zip(vals, want):
            assert close_to(g, w), (i, vals)


def test_dirty_bars_cleaning_order(spark):
    # Made-up arrival-ordered rows: duplicates, NULL and NaN closes, a NULL volume.
    rows = [
        (1, D(2024, 1, 3), "AAAA3.SA", 11.0, 100),
        (2, D(2024, 1, 2), "AAAA3.SA", 10.0, 100),
        (3, D(2024, 1, 3), "AAAA3.SA", 99.0, 100),
        (4, D(2024, 1, 4), "AAAA3.SA", None, 100),
        (5, D(2024, 1, 4), "AAAA3.SA", 12.0, 100),
        (6, D(2024, 1, 5), "AAAA3.SA", float("nan"), 100),
        (7, D(2024, 1, 8), "AAAA3.SA", 13.0, None),
        (8, D(2024, 1, 3), "BBBB4.SA", -1.0, 0),
    ]
    df = spark.createDataFrame(
        [(s, d, t, 10.0, 10.0, 10.0, c, v) for s, d, t, c, v in rows],
        "seq long, date date, ticker string, open double, high double, low double, "
        "close double, volume long")
    kept = clean_bars(df, ["seq"]).orderBy("ticker", "date").collect()
    assert [(r["ticker"], r["date"], r["close"]) for r in kept] == [
        ("AAAA3.SA", D(2024, 1, 2), 10.0), ("AAAA3.SA", D(2024, 1, 3), 11.0),
        ("BBBB4.SA", D(2024, 1, 3), -1.0)]
    # Deduplication leaves six keys; three of them are incomplete. Counted
    # from the eight landed rows, cleaning removes five.
    audit = cleaning_audit(first_per_key(df, ["seq"])).first()
    assert (audit["rows_in"], audit["rows_removed"], audit["rows_kept"]) == (6, 3, 3)
    assert df.count() - len(kept) == 5


def test_rolling_windows_match_feature_columns(spark):
    df = bars_df(spark, SMALL_PANEL)
    feats = {(r["ticker"], r["date"]): r for r in add_features(df).collect()}
    for r in rolling_volatility(df, 21).collect():
        assert close_to(r["volatility"], feats[(r["ticker"], r["date"])]["volatility_21d"])
    for r in volume_average(df, 21).collect():
        f = feats[(r["ticker"], r["date"])]
        assert close_to(r["volume_ma"], f["volume_ma_21"])
        assert close_to(r["volume_ratio"], f["volume_ratio"])
    with pytest.raises(ValueError):
        rolling_volatility(df, 1)


def test_cumulative_return_tracks_first_close(spark):
    import random
    rnd = random.Random(7)
    rows, price, d = [], 20.0, D(2024, 1, 1)
    for i in range(120):
        price *= 1 + rnd.uniform(-0.05, 0.05)
        rows.append(("WALK3.SA", d + dt.timedelta(days=i), price + 1, price - 1, price, 10))
    out = add_features(bars_df(spark, rows)).orderBy("date").collect()
    first = out[0]["close"]
    for r in out[1:]:
        assert close_to(r["cumulative_return"], r["close"] / first - 1, 1e-9)


def test_features_ignore_partitioning(spark):
    df = bars_df(spark, SMALL_PANEL)
    a = sorted(map(tuple, add_features(df).collect()), key=str)
    b = sorted(map(tuple, add_features(df.repartition(7)).collect()), key=str)
    assert [str(x) for x in a] == [str(x) for x in b]


def test_incomplete_rows_dropped_nan_included(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 2), "X", 1.0, 1.0, 1.0, float("nan"), 1),
         (D(2024, 1, 3), "X", 1.0, 1.0, 1.0, 1.0, 1)], RAW_SCHEMA)
    assert drop_incomplete(df).count() == 1
    assert add_features(df.where(F.col("date") > D(2024, 1, 2))).count() == 1
