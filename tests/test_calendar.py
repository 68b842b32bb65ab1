"""Business-day arithmetic against a brute-force walk over the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwise.functions.calendar import add_business_days, business_days_between
from barwise.functions.symbols import file_symbol, normalized_symbol
from barwise.plans.collect import collection_window


def brute_add(start: dt.date, k: int) -> dt.date:
    d, n = start, 0
    while n < k:
        d += dt.timedelta(days=1)
        if d.weekday() < 5:
            n += 1
    return d


def brute_between(a: dt.date, b: dt.date) -> int:
    return sum(1 for i in range((b - a).days) if (a + dt.timedelta(days=i)).weekday() < 5)


def test_add_business_days_every_weekday(spark):
    starts = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(14)]
    rows = [(s, k) for s in starts for k in range(1, 31)]
    df = spark.createDataFrame(rows, "s date, k int")
    got = df.select("s", "k", add_business_days(F.col("s"), F.col("k")).alias("d")).collect()
    for r in got:
        assert r["d"] == brute_add(r["s"], r["k"]), r


def test_horizon_fixtures(spark):
    cases = [(dt.date(2024, 1, 5), dt.date(2024, 1, 8), dt.date(2024, 2, 16)),
             (dt.date(2024, 1, 6), dt.date(2024, 1, 8), dt.date(2024, 2, 16)),
             (dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 2, 19)),
             (dt.date(2024, 12, 24), dt.date(2024, 12, 25), dt.date(2025, 2, 4))]
    df = spark.createDataFrame([(c[0],) for c in cases], "s date")
    out = df.select("s", add_business_days(F.col("s"), F.lit(1)).alias("first"),
                    add_business_days(F.col("s"), F.lit(30)).alias("last")).collect()
    got = {r["s"]: (r["first"], r["last"]) for r in out}
    for s, first, last in cases:
        assert got[s] == (first, last)


def test_business_days_between(spark):
    base = dt.date(2024, 2, 26)
    rows = [(base + dt.timedelta(days=i), base + dt.timedelta(days=i + n))
            for i in range(8) for n in range(-2, 40)]
    df = spark.createDataFrame(rows, "a date, b date")
    for r in df.select("a", "b", business_days_between("a", "b").alias("n")).collect():
        assert r["n"] == brute_between(r["a"], r["b"]), r


def test_lookback_over_leap_day():
    start, end = collection_window("2024-03-01T12:00:00+00:00")
    assert (start, end) == (dt.date(2022, 3, 2), dt.date(2024, 3, 1))


def test_symbol_helpers(spark):
    df = spark.createDataFrame([("PETR4.SA",), ("AAPL",), ("X.SA.SA",), ("abc.sa",), (" vale3 ",)], "s string")
    got = {r["s"]: (r["f"], r["n"]) for r in df.select(
        "s", file_symbol("s").alias("f"), normalized_symbol("s").alias("n")).collect()}
    assert got["PETR4.SA"] == ("petr4", "PETR4.SA")
    assert got["AAPL"][0] == "aapl"
    assert got["X.SA.SA"][0] == "x"
    assert got["abc.sa"] == ("abc.sa", "ABC.SA")
    assert got[" vale3 "] == (" vale3 ", "VALE3.SA")
