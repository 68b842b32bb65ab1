"""Analytics against brute-force computations on made-up series."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from barwise.operators.analytics import (business_day_closes, ma_crossovers, max_drawdown,
                                         return_quantiles, top_movers)

D = dt.date


def test_max_drawdown_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for t in range(6):
        price = 10.0
        for i in range(60):
            price = max(0.0, price + rnd.choice([-2, -1, 0, 1, 2]))
            rows.append((f"T{t}", D(2024, 1, 1) + dt.timedelta(days=i), float(price)))
    rows.append(("ZERO", D(2024, 1, 1), 0.0))
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = {r["ticker"]: r for r in max_drawdown(df).collect()}
    for t, grp in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        grp = list(grp)
        best = None
        peak = -math.inf
        for _, d, c in grp:
            peak = max(peak, c)
            if peak > 0:
                dd = c / peak - 1
                if best is None or dd < best[0]:
                    pdate = max(d2 for _, d2, c2 in grp if d2 <= d and c2 == peak)
                    best = (dd, d, pdate)
        r = got[t]
        assert r["sessions"] == len(grp)
        if best is None:
            assert r["max_drawdown"] is None and r["peak_date"] is None
        else:
            assert math.isclose(r["max_drawdown"], best[0], abs_tol=1e-12)
            assert (r["trough_date"], r["peak_date"]) == (best[1], best[2])


def test_business_day_closes_with_weekend_rows(spark):
    rows = [("A", D(2024, 1, 4), 1.0), ("A", D(2024, 1, 6), 2.0), ("A", D(2024, 1, 10), 3.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = [(r["date"], r["close"], r["filled"], r["source_date"])
           for r in business_day_closes(df).orderBy("date").collect()]
    assert got == [
        (D(2024, 1, 4), 1.0, False, D(2024, 1, 4)),
        (D(2024, 1, 5), 1.0, True, D(2024, 1, 4)),
        (D(2024, 1, 8), 2.0, True, D(2024, 1, 6)),
        (D(2024, 1, 9), 2.0, True, D(2024, 1, 6)),
        (D(2024, 1, 10), 3.0, False, D(2024, 1, 10)),
    ]


def test_top_movers_ties_and_small_sessions(spark):
    rows = [(D(2024, 1, 2), t, r) for t, r in [("B", 0.1), ("A", 0.1), ("C", -0.2)]]
    df = spark.createDataFrame(rows, "date date, ticker string, daily_return double")
    got = [(r["side"], r["rank"], r["ticker"]) for r in top_movers(df).orderBy("side", "rank").collect()]
    assert got == [("gain", 1, "A"), ("gain", 2, "B"), ("gain", 3, "C"),
                   ("loss", 1, "C"), ("loss", 2, "A"), ("loss", 3, "B")]


@pytest.mark.parametrize("n", [1, 7, 100, 1000])
def test_quantile_rank_error(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.normal(0, 1, n)
    df = spark.createDataFrame([("T", float(v)) for v in vals], "ticker string, daily_return double")
    s = np.sort(vals)
    for r in return_quantiles(df).collect():
        assert r["n"] == n
        rank = int(np.searchsorted(s, r["value"])) + 1
        assert abs(rank - math.ceil(r["p"] * n)) <= max(0.01 * n, 1)


def test_ma_crossovers_ignore_rounding_noise(spark):
    # Averages that are equal except for a last-bit rounding error are a tie:
    # the row after the tie, where the gap opens, is the crossing.
    tie = 0.56
    noisy = math.nextafter(tie, 0.0)
    rows = [
        ("A", D(2024, 1, 1), 1.0, 0.50, 0.55),
        ("A", D(2024, 1, 2), 1.0, tie, noisy),
        ("A", D(2024, 1, 3), 1.0, 0.57, 0.56),
        ("A", D(2024, 1, 4), 1.0, 0.55, 0.56),
        ("A", D(2024, 1, 5), 1.0, None, 0.56),
        ("A", D(2024, 1, 8), 1.0, 0.58, 0.56),
        ("B", D(2024, 1, 1), 1.0, 0.60, 0.50),
    ]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, ma_7 double, ma_21 double")
    got = sorted((r["ticker"], r["date"], r["direction"]) for r in ma_crossovers(df).collect())
    assert got == [("A", D(2024, 1, 3), "up"), ("A", D(2024, 1, 4), "down")]
