"""Forecasts on made-up series with known shape."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from barwise.operators import forecast as fc

START = dt.date(2022, 1, 3)


def weekdays(n: int, start: dt.date = START) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def series(spark, ticker_fn: dict, n: int = 520):
    rows = []
    for ticker, fn in ticker_fn.items():
        for d in weekdays(n):
            x = (d - START).days
            rows.append((d, ticker, float(fn(x))))
    return spark.createDataFrame(rows, "date date, ticker string, close double")


def future_of(out, ticker):
    return sorted((r for r in out if r["ticker"] == ticker and r["is_forecast"]),
                  key=lambda r: r["date"])


def test_shapes_and_known_signals(spark):
    closes = series(spark, {
        "FLAT3.SA": lambda x: 25.0,
        "LINE3.SA": lambda x: 50 + 0.02 * x,
        "KINK3.SA": lambda x: 50 + 0.05 * x - 0.08 * max(x - 365, 0),
    })
    out = fc.forecast_table(closes).collect()
    for t in ("FLAT3.SA", "LINE3.SA", "KINK3.SA"):
        rows = [r for r in out if r["ticker"] == t]
        assert len(rows) == 520 + 30
        fut = future_of(out, t)
        assert len(fut) == 30 and all(r["date"].weekday() < 5 for r in fut)
        for r in rows:
            assert r["lower_bound"] <= r["predicted_close"] <= r["upper_bound"]
            assert all(math.isfinite(r[c]) for c in ("predicted_close", "lower_bound", "upper_bound"))
    flat = future_of(out, "FLAT3.SA")
    assert all(abs(r["predicted_close"] - 25) < 0.05 for r in flat)
    assert all(r["upper_bound"] - r["lower_bound"] < 0.5 for r in flat)
    line = future_of(out, "LINE3.SA")
    for r in line:
        assert abs(r["predicted_close"] - (50 + 0.02 * (r["date"] - START).days)) < 0.5
    # After the kink the series falls 0.03 a day. On noiseless data the yearly
    # terms also bend to the kink, so only the direction and size are checked.
    kink = future_of(out, "KINK3.SA")
    slope = (kink[-1]["predicted_close"] - kink[0]["predicted_close"]) / (kink[-1]["date"] - kink[0]["date"]).days
    assert -0.1 < slope < -0.01


def test_seasonal_swing_recovered(spark):
    closes = series(spark, {
        "SEAS3.SA": lambda x: (50 + 0.02 * x) * (1 + 0.1 * math.sin(2 * math.pi * x / 365.25))})
    hist = [r for r in fc.forecast_table(closes).collect() if not r["is_forecast"]]
    err = [abs(r["predicted_close"] - (50 + 0.02 * (r["date"] - START).days)
               * (1 + 0.1 * math.sin(2 * math.pi * (r["date"] - START).days / 365.25))) for r in hist]
    assert np.mean(err) < 0.5


def test_staggered_short_and_empty(spark):
    rows = [(d, "STAG3.SA", 10.0 + i) for i, d in enumerate(weekdays(40))]
    rows += [(d, "STAG4.SA", 20.0 + i) for i, d in enumerate(weekdays(25))]
    rows += [(START, "ONE3.SA", 5.0)]
    rows += [(START, "TWO3.SA", 5.0), (dt.date(2022, 1, 4), "TWO3.SA", 6.0)]
    df = spark.createDataFrame(rows, "date date, ticker string, close double")
    models = fc.fit_models(df)
    skipped = [r["ticker"] for r in fc.skipped_tickers(models).collect()]
    assert skipped == ["ONE3.SA"]
    out = fc.forecast_table(df, models).collect()
    counts = {}
    for r in out:
        counts[r["ticker"]] = counts.get(r["ticker"], 0) + 1
    assert counts == {"STAG3.SA": 70, "STAG4.SA": 55, "TWO3.SA": 32}
    last3 = max(r["date"] for r in out if r["ticker"] == "STAG3.SA" and not r["is_forecast"])
    first3 = min(r["date"] for r in out if r["ticker"] == "STAG3.SA" and r["is_forecast"])
    assert first3 > last3 and last3 == weekdays(40)[-1]
    empty = spark.createDataFrame([], "date date, ticker string, close double")
    assert fc.forecast_table(empty).count() == 0
    assert fc.forecast_table(empty).columns == ["date", "predicted_close", "lower_bound",
                                                "upper_bound", "ticker", "is_forecast"]


def test_tickers_do_not_affect_each_other(spark):
    a = series(spark, {"AAAA3.SA": lambda x: 30 + 0.01 * x}, n=200)
    b = series(spark, {"BBBB3.SA": lambda x: 10 + math.sin(x)}, n=200)
    alone = {r["date"]: r["predicted_close"] for r in fc.forecast_table(a).collect()}
    both = {r["date"]: r["predicted_close"]
            for r in fc.forecast_table(a.unionByName(b)).collect() if r["ticker"] == "AAAA3.SA"}
    assert alone == both


def test_summary_line_rounds_half_up(spark):
    rows = [(dt.date(2024, 1, 8), 2.675, 1.005, 3.0, "PETR4.SA", True),
            (dt.date(2024, 1, 5), 9.0, 8.0, 10.0, "PETR4.SA", True)]
    df = spark.createDataFrame(rows, "date date, predicted_close double, lower_bound double, "
                                     "upper_bound double, ticker string, is_forecast boolean")
    r = fc.forecast_summary(df).first()
    assert r["date"] == dt.date(2024, 1, 8)
    assert r["line"] == "PETR4.SA: previsão final = R$ 2.68 (intervalo: 1.01 ~ 3.00)"


def test_components_match_brute_force_model_evaluation(spark):
    rnd = np.random.default_rng(5)
    noise = {x: rnd.normal(0, 0.3) for x in range(800)}
    closes = series(spark, {
        "UP": lambda x: 20 + 0.05 * x + math.sin(2 * math.pi * x / 365.25) + noise[x],
        "FLAT": lambda x: 7.0 + noise[x] / 10,
    }, n=300)
    closes = closes.unionByName(spark.createDataFrame(
        [(START, "ONE", 3.0)], "date date, ticker string, close double"))
    models = fc.fit_models(closes)
    got = fc.components(closes, models).collect()
    scored = {(r["ticker"], r["date"]): r["predicted_close"]
              for r in fc.forecast(closes, models).collect()}
    stored = {r["ticker"]: r.asDict() for r in models.collect()}
    assert {r["ticker"] for r in got} == {"UP", "FLAT"}
    assert len(got) == 2 * (300 + fc.HORIZON)
    epoch = dt.date(1970, 1, 1)
    for r in got:
        m = stored[r["ticker"]]
        t = (r["date"] - m["first_date"]).days / m["span_days"]
        days = (r["date"] - epoch).days
        trend = m["m"] + m["k"] * t + sum(
            d * max(t - c, 0.0) for c, d in zip(m["changepoints"], m["deltas"]))
        season = sum(b * math.sin(f * days + p)
                     for b, f, p in zip(m["betas"], m["freqs"], m["phases"]))
        factor = 1.0 + season - m["season_offset"]
        assert math.isclose(r["trend"], m["y_scale"] * trend, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["seasonal_factor"], factor, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["predicted_close"], r["trend"] * r["seasonal_factor"], rel_tol=1e-12)
        assert math.isclose(r["predicted_close"], scored[(r["ticker"], r["date"])], rel_tol=1e-9)
        assert r["is_forecast"] == (r["date"] > m["last_date"])


def noisy(seed: int, n: int = 400):
    """A made-up random walk on weekdays."""
    rng = np.random.default_rng(seed)
    days = np.array([(d - fc.EPOCH).days for d in weekdays(n)])
    return days, 50 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))


def one_by_one(series, prior_scale: float, x: np.ndarray, sweeps: int) -> np.ndarray:
    """Slow reference: the best value of one coefficient at a time, in turn."""
    x, split, shrink = x.copy(), series.split, series.shrink(prior_scale)
    for _ in range(sweeps):
        residuals = series.residuals(x)
        for j in range(len(x)):
            if j < split:
                column = series.trend[:, j] * (1 + series.season @ x[split:])
            else:
                column = series.season[:, j - split] * (series.trend @ x[:split])
            sigma2 = series.sigma2(residuals)
            pull = column @ residuals / sigma2 + x[j] * (column @ column) / sigma2
            found = np.sign(pull) * max(abs(pull) - shrink[j], 0) / (column @ column / sigma2 + series.ridge[j])
            residuals = residuals - column * (found - x[j])
            x[j] = found
    return x


def test_fit_agrees_with_a_slow_reference_solver():
    for seed, prior_scale in ((1, 0.05), (2, 0.3)):
        series = fc.Posterior(*noisy(seed))
        found, converged = series.mode(prior_scale, series.start())
        assert converged
        shrink = series.shrink(prior_scale)
        slow = one_by_one(series, prior_scale, series.start(), 3000)
        best, reference = (series.cost(x, series.residuals(x), shrink) for x in (found, slow))
        assert best <= reference + 1e-3
        # No single coefficient can do better, and most trend changes are exactly 0.
        again = one_by_one(series, prior_scale, found, 5)
        assert best - series.cost(again, series.residuals(again), shrink) < 1e-4
        assert (found[2:series.split] == 0).sum() >= 10


def test_short_and_odd_series_converge():
    days, close = noisy(3)
    for n in (2, 3, 5, 20, 60, 120, 200):
        assert fc.fit_series(days[:n], close[:n])[0]["converged"], n
    for odd in (np.zeros(50), np.full(50, 7.0), np.r_[np.full(25, 1.0), np.full(25, 1000.0)], np.r_[np.zeros(49), 5.0]):
        model = fc.fit_series(days[:50], odd)[0]
        assert model["converged"] and math.isfinite(model["sigma"])


def walks(spark, tickers: int, n: int = 420):
    rows = [(d, f"T{k}", float(c)) for k in range(tickers) for d, c in zip(weekdays(n), noisy(k, n)[1])]
    return spark.createDataFrame(rows, "date date, ticker string, close double")


def test_prices_that_never_move_are_fitted():
    days = np.array([(d - dt.date(1970, 1, 1)).days for d in weekdays(520)])
    for price in (0.0, 0.01, 25.0):
        for n in range(100, 520, 10):
            model, = fc.fit_series(days[:n], np.full(n, price))
            assert model["converged"] and abs(model["k"]) < 1e-4
            assert abs(model["y_scale"] * model["m"] - price) <= 1e-4 * price


def test_equations_that_follow_from_others_are_solved():
    assert np.allclose(fc.solved(np.ones((2, 2)), np.array([2.0, 2.0])), [1.0, 1.0])
