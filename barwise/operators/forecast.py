"""Trend-and-seasonality forecasts of daily closes, one model per ticker.

Model (multiplicative seasonality)::

    close / y_scale = g(t) * (1 + s(date)) + noise,   noise ~ Normal(0, sigma)
    g(t) = m + k t + sum_j delta_j * max(t - c_j, 0)
    s(date) = Fourier series of days since 1970-01-01:
              order 10 at period 365.25 (yearly), order 3 at period 7 (weekly)

``t`` runs from 0 to 1 over the ticker's history; up to 25 changepoints c_j
are spread evenly by row over the first 80% of it. Priors: m, k ~ N(0, 5);
delta_j ~ Laplace(0, 0.05 unless chosen otherwise); beta ~ N(0, 10). The
estimate is the posterior mode, found by Newton steps whose quadratic model keeps
the Laplace prior as it is: most trend changes are exactly 0. A model row says
whether the steps converged.

Fitting is the only step that leaves the JVM: ``groupBy(keys).applyInPandas``
sends each ticker's closes (one row per session, so bounded by the calendar)
to a Python worker and gets back one model row. Scoring is pure column
expressions over the model row's coefficient arrays, joined to the dates on
the ticker key, so predictions stay in whole-stage code generation.

80% bounds combine the residual noise with the spread of future trend
changes: changes arrive at rate S per unit of t with Laplace(0, lambda)
size, lambda = mean |delta|, giving a slope-driven variance of
2 S lambda^2 h^3 / 3 at h = max(t - 1, 0).
"""

from __future__ import annotations

import sys

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.calendar import add_business_days
from barwise.functions.numeric import is_finite
from barwise.session import compute_partitions

# Python workers may not have this package installed: ship the functions
# that run inside tasks by value rather than by module reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HORIZON = 30
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR_SCALE = 0.05
TREND_PRIOR_SD = 5.0
SEASONALITY_PRIOR_SD = 10.0
SEASONALITIES = ((365.25, 10), (7.0, 3))  # (period in days, Fourier order)
INTERVAL_Z = 1.2815515655446004  # standard normal 90th percentile: 80% two-sided
SIGMA_FLOOR = 1e-6
MAX_ROUNDS = 1000
#: A fit has converged when a step gains less than this share of the posterior.
TOLERANCE = 1e-9
#: Rounds that leave out the curvature of the residuals; enough for most series.
PLAIN_ROUNDS = 12
EPOCH = dt.date(1970, 1, 1)

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("prior_scale", T.DoubleType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("span_days", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("trend_spread", T.DoubleType()),
    T.StructField("daily_move", T.DoubleType()),
    T.StructField("season_offset", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("betas", T.ArrayType(T.DoubleType())),
    T.StructField("freqs", T.ArrayType(T.DoubleType())),
    T.StructField("phases", T.ArrayType(T.DoubleType())),
]


def model_schema(keys: list[T.StructField]) -> T.StructType:
    return T.StructType(list(keys) + MODEL_FIELDS)


def fourier_terms() -> tuple[np.ndarray, np.ndarray]:
    """Angular frequency per day and phase of each seasonal column.

    Columns are sin then cos for each order of each seasonality; cos is
    written as sin shifted by pi/2 so one expression scores every column.
    """
    freqs, phases = [], []
    for period, order in SEASONALITIES:
        for j in range(1, order + 1):
            w = 2.0 * math.pi * j / period
            freqs += [w, w]
            phases += [0.0, math.pi / 2.0]
    return np.array(freqs), np.array(phases)


def _changepoints(t: np.ndarray) -> np.ndarray:
    n = len(t)
    count = min(N_CHANGEPOINTS, max(int(math.floor(CHANGEPOINT_RANGE * n)) - 1, 0))
    if count <= 0:
        return np.zeros(0)
    hist_end = int(math.floor(CHANGEPOINT_RANGE * n))
    idx = np.linspace(0, hist_end - 1, count + 1).round().astype(int)[1:]
    return t[idx]


def solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of linear equations; the shortest one where some follow from
    others. On closes that the model meets exactly, such as a price that never moved,
    the priors are too weak to tell seasonal terms apart that agree on all weekdays."""
    try:
        return np.linalg.solve(matrix, right)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(matrix, right)[0]


def sparse_minimum(hess: np.ndarray, slope: np.ndarray, shrink: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The x that minimises ``x hess x / 2 - slope x + sum(shrink |x|)``.

    Coefficients that ``shrink`` holds at 0 are left out of the equations. One
    that would change its sign on the way to their solution stops at 0 and
    leaves; one whose slope outweighs its penalty comes in.
    """
    x, sign = start.copy(), np.sign(start)
    free = shrink == 0
    active = free | (x != 0)
    for _ in range(20 * len(x)):
        at = np.flatnonzero(active)
        target = np.zeros_like(x)
        target[at] = solved(hess[np.ix_(at, at)], slope[at] - shrink[at] * sign[at])
        crossing = np.flatnonzero(active & ~free & (target * sign < 0))
        if len(crossing):
            share = -x[crossing] / (target - x)[crossing]
            stopped = crossing[np.argmin(share)]
            x = x + share.min() * (target - x)
            x[stopped], sign[stopped], active[stopped] = 0.0, 0.0, False
            continue
        x = target
        pull = hess @ x - slope
        excess = np.where(active, 0.0, np.abs(pull) - shrink)
        enters = int(np.argmax(excess))
        if excess[enters] <= 1e-9 * (1 + shrink[enters]):
            break
        active[enters], sign[enters] = True, -np.sign(pull[enters])
    return x


class Posterior:
    """One series with its model: how likely coefficients are, and the best ones."""

    def __init__(self, days: np.ndarray, close: np.ndarray):
        order = np.argsort(days, kind="stable")
        days, close = days[order].astype(float), close[order].astype(float)
        self.n = len(days)
        self.y_scale = float(np.max(np.abs(close))) or 1.0
        self.y = close / self.y_scale
        self.span = float(days[-1] - days[0]) or 1.0
        t = (days - days[0]) / self.span
        self.changepoints = _changepoints(t)
        self.trend = np.column_stack([np.ones(self.n), t] + [np.maximum(t - c, 0.0) for c in self.changepoints])
        self.freqs, self.phases = fourier_terms()
        # Seasonal columns are centred over the history, so the seasonal factor
        # averages to 1 there and the trend alone carries the level; on
        # weekday-only data the weekly columns would otherwise contain a constant
        # that trades off against the trend.
        season = np.sin(np.outer(days, self.freqs) + self.phases)
        self.centre = season.mean(axis=0)
        self.season = season - self.centre
        self.split = self.trend.shape[1]
        self.ridge = np.concatenate([np.full(2, TREND_PRIOR_SD ** -2.0), np.zeros(self.split - 2),
                                     np.full(self.season.shape[1], SEASONALITY_PRIOR_SD ** -2.0)])
        before, moves = close[:-1], np.diff(close)
        relative = moves[before != 0] / before[before != 0]
        self.daily_move = float(np.sqrt(np.mean(relative ** 2)) * abs(close[-1])) if len(relative) else None

    def shrink(self, prior_scale: float) -> np.ndarray:
        return np.where(np.arange(len(self.ridge)) < self.split, self.ridge == 0, False) / prior_scale

    def residuals(self, x: np.ndarray) -> np.ndarray:
        return self.y - (self.trend @ x[:self.split]) * (1.0 + self.season @ x[self.split:])

    def sigma2(self, residuals: np.ndarray) -> float:
        return max(float(residuals @ residuals) / self.n, SIGMA_FLOOR ** 2)

    def cost(self, x: np.ndarray, residuals: np.ndarray, shrink: np.ndarray) -> float:
        """Minus the log posterior, with the likeliest sigma for these residuals."""
        sigma2 = self.sigma2(residuals)
        return float(residuals @ residuals / (2 * sigma2) + self.n * math.log(sigma2) / 2
                     + x @ (self.ridge * x) / 2 + shrink @ np.abs(x))

    def start(self) -> np.ndarray:
        """The trend alone by ridge regression, no seasonality."""
        variance = max(float(np.var(self.y)), SIGMA_FLOOR ** 2)
        ridge = np.where(self.ridge == 0, 1 / (2 * CHANGEPOINT_PRIOR_SCALE ** 2), self.ridge)[:self.split]
        trend = solved(self.trend.T @ self.trend + np.diag(variance * ridge), self.trend.T @ self.y)
        return np.concatenate([trend, np.zeros(self.season.shape[1])])

    def _curvature(self, x: np.ndarray, residuals: np.ndarray, exact: bool) -> tuple[np.ndarray, np.ndarray]:
        """Second and first derivatives of the likelihood and the ridge."""
        sigma2, split = self.sigma2(residuals), self.split
        moved = np.hstack([self.trend * (1.0 + self.season @ x[split:])[:, None],
                           self.season * (self.trend @ x[:split])[:, None]])
        hess, slope = moved.T @ moved / sigma2 + np.diag(self.ridge), moved.T @ residuals / sigma2
        if exact:
            cross = (self.trend * (residuals / sigma2)[:, None]).T @ self.season
            hess[:split, split:] -= cross
            hess[split:, :split] -= cross.T
            if sigma2 > SIGMA_FLOOR ** 2:
                hess -= np.outer(slope, slope) * (2 / self.n)
            # A direction that curves downwards is followed as far as one that
            # curves upwards as much, so every step has a lowest point.
            values, vectors = np.linalg.eigh(hess)
            hess = (vectors * np.maximum(np.abs(values), 1e-10 * values[-1])) @ vectors.T
        return hess, slope - self.ridge * x

    def mode(self, prior_scale: float, x: np.ndarray) -> tuple[np.ndarray, bool]:
        """The likeliest coefficients from ``x`` on, and whether steps converged."""
        shrink = self.shrink(prior_scale)
        residuals, damping = self.residuals(x), 0.0
        current = self.cost(x, residuals, shrink)
        for done in range(MAX_ROUNDS):
            hess, slope = self._curvature(x, residuals, done >= PLAIN_ROUNDS)
            for _ in range(30):
                damped = damping * np.diag(hess) + 1e-12
                found = sparse_minimum(hess + np.diag(damped), slope + (hess @ x) + damped * x, shrink, x)
                left = self.residuals(found)
                value = self.cost(found, left, shrink)
                if value <= current + 1e-12 * abs(current):
                    break
                damping = max(4 * damping, 1e-3)
            else:
                return x, False
            x, residuals, gain, current = found, left, current - value, value
            damping = damping / 3 if damping > 1e-6 else 0.0
            if gain <= TOLERANCE * (1 + abs(current)):
                return x, True
        return x, False

    def model(self, prior_scale: float, x: np.ndarray, converged: bool) -> dict:
        deltas, betas = x[2:self.split], x[self.split:]
        return {
            "converged": converged, "prior_scale": prior_scale,
            "y_scale": self.y_scale, "span_days": self.span, "m": float(x[0]), "k": float(x[1]),
            "sigma": math.sqrt(self.sigma2(self.residuals(x))),
            "trend_spread": float(np.mean(np.abs(deltas))) if len(deltas) else 0.0,
            "daily_move": self.daily_move, "season_offset": float(betas @ self.centre),
            "changepoints": self.changepoints.tolist(), "deltas": deltas.tolist(), "betas": betas.tolist(),
            "freqs": self.freqs.tolist(), "phases": self.phases.tolist(),
        }


def fit_series(days: np.ndarray, close: np.ndarray, prior_scales: tuple[float, ...] = (CHANGEPOINT_PRIOR_SCALE,)) -> list[dict]:
    """Posterior-mode fits of one series, one per prior scale of the trend changes;
    ``days`` are days since the epoch. Each fit starts where the one before ended."""
    series = Posterior(days, close)
    models, x = [], series.start()
    for prior_scale in prior_scales:
        x, converged = series.mode(prior_scale, x)
        models.append(series.model(prior_scale, x, converged))
    return models


def _fit_group(keys: list[str], prior_scales: tuple[float, ...]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        key_values = {k: pdf[k].iloc[0] for k in keys}
        scales = (float(pdf["prior_scale"].iloc[0]),) if "prior_scale" in pdf else prior_scales
        pdf = pdf[np.isfinite(pdf["close"].astype(float))]
        dates = pd.to_datetime(pdf["date"])
        n = len(pdf)
        base = {**key_values, "n_obs": n,
                "first_date": dates.min().date() if n else None,
                "last_date": dates.max().date() if n else None}
        if n < 2:
            rows = [{**base, "status": "skipped", "prior_scale": scale} for scale in scales]
        else:
            days = ((dates - pd.Timestamp(EPOCH)).dt.days).to_numpy()
            rows = [{**base, "status": "ok", **model} for model in fit_series(days, pdf["close"].to_numpy(), scales)]
        cols = keys + [f.name for f in MODEL_FIELDS]
        return pd.DataFrame([{c: row.get(c) for c in cols} for row in rows], columns=cols)
    return fit


def fit_models(closes: DataFrame, keys: list[str] | None = None, partitions: int | None = None,
               prior_scales: tuple[float, ...] = (CHANGEPOINT_PRIOR_SCALE,)) -> DataFrame:
    """One model row per key group (by default per ticker) and prior scale. A column
    ``prior_scale`` of ``closes``, the same in all rows of a group, goes before.

    Groups with fewer than two closes get status 'skipped' and no
    coefficients. Only the key, date and close columns reach Python.

    Each group costs a full numerical fit, so the stage is bound by CPU, not
    bytes. The closes are hash-partitioned on the keys into an explicit
    number of partitions (by default two per core): adaptive execution would
    otherwise merge the small closes shuffle into a few tasks and leave most
    cores idle. The grouping reuses this partitioning, so there is still
    only one exchange.
    """
    keys = keys or ["ticker"]
    key_fields = [closes.schema[k] for k in keys]
    parts = partitions or compute_partitions(closes.sparkSession)
    own = ["prior_scale"] if "prior_scale" in closes.columns else []
    slim = closes.select(*keys, "date", "close", *own).repartition(parts, *keys)
    return slim.groupBy(*keys).applyInPandas(_fit_group(keys, tuple(prior_scales)), model_schema(key_fields))


# ---------------------------------------------------------------- scoring

def _sum_array(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _with_components(dates: DataFrame, models: DataFrame, keys: list[str]) -> DataFrame:
    """``dates`` joined to their fitted models, with the scaled time ``_t``,
    the trend ``_trend`` (in units of ``y_scale``) and the seasonal factor
    ``_mult``.

    Pure column expressions over the model arrays: the trend adds each
    changepoint's hinge, the seasonality sums one sine per coefficient.
    """
    ok = models.where(F.col("status") == "ok")
    j = dates.join(ok, keys)
    t = F.datediff(F.col("date"), F.col("first_date")) / F.col("span_days")
    epoch_days = F.datediff(F.col("date"), F.lit(EPOCH)).cast("double")
    hinge = _sum_array(F.zip_with("changepoints", "deltas",
                                  lambda c, d: d * F.greatest(F.col("_t") - c, F.lit(0.0))))
    trend = F.col("m") + F.col("k") * F.col("_t") + F.coalesce(hinge, F.lit(0.0))
    season = _sum_array(F.transform(
        F.arrays_zip("betas", "freqs", "phases"),
        lambda z: z["betas"] * F.sin(z["freqs"] * F.col("_days") + z["phases"])))
    scored = j.withColumns({"_t": t, "_days": epoch_days})
    return scored.withColumns({"_trend": trend,
                               "_mult": F.lit(1.0) + season - F.col("season_offset")})


def score(dates: DataFrame, models: DataFrame, keys: list[str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Prediction and 80% bounds for every (key, date) row of ``dates``, with the
    columns of dates and models named in ``carry``. A key with several models gets
    a row for each."""
    keys = keys or ["ticker"]
    scored = _with_components(dates, models, keys)
    h = F.greatest(F.col("_t") - F.lit(1.0), F.lit(0.0))
    n_cp = F.size("changepoints").cast("double")
    trend_var = F.lit(2.0) * n_cp * F.col("trend_spread") ** 2 * h ** 3 / F.lit(3.0)
    half = (F.lit(INTERVAL_Z) * F.col("y_scale")
            * F.sqrt(F.col("sigma") ** 2 + F.col("_mult") ** 2 * trend_var))
    pred = F.col("y_scale") * F.col("_trend") * F.col("_mult")
    return scored.select(
        *keys, "date", *carry,
        pred.alias("predicted_close"),
        (pred - half).alias("lower_bound"),
        (pred + half).alias("upper_bound"),
        (F.col("date") > F.col("last_date")).alias("is_forecast"))


def horizon_dates(models: DataFrame, keys: list[str] | None = None,
                  horizon: int = HORIZON) -> DataFrame:
    """The ``horizon`` Monday-to-Friday dates after each model's last date."""
    keys = keys or ["ticker"]
    ok = models.where(F.col("status") == "ok")
    steps = ok.select(*keys, "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int").alias("step"),
                        add_business_days(F.col("last_date"), F.col("step")).alias("date"))


def fittable_last_dates(closes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Last date of every key that the fit accepts (two or more finite
    closes), marked 'ok' like a model row, computed without fitting."""
    keys = keys or ["ticker"]
    last = closes.where(is_finite("close")).groupBy(*keys).agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("_n"))
    return last.where(F.col("_n") >= 2).withColumn("status", F.lit("ok"))


def forecast_dates(closes: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The horizon of every ticker with at least two rows, without fitting."""
    return horizon_dates(fittable_last_dates(closes), ["ticker"], horizon)


def forecast(closes: DataFrame, models: DataFrame | None = None,
             keys: list[str] | None = None, horizon: int = HORIZON) -> DataFrame:
    """Every history date plus the horizon, scored, for every fitted key. Dates
    whose close is missing or not finite are no history.

    When the models are fitted here, the horizon is derived from the closes
    rather than from the models, so the grouped fit appears once in the plan
    (reading the models on both sides of the scoring join would run it twice).
    """
    keys = keys or ["ticker"]
    closes = closes.where(is_finite("close"))
    if models is None:
        models = fit_models(closes, keys)
        ends = fittable_last_dates(closes, keys)
    else:
        ends = models
    history = closes.select(*keys, "date")
    future = horizon_dates(ends, keys, horizon).select(*keys, "date")
    return score(history.unionByName(future), models, keys)


def forecast_table(closes: DataFrame, models: DataFrame | None = None,
                   horizon: int = HORIZON) -> DataFrame:
    """Forecast rows in the published column order."""
    out = forecast(closes, models, ["ticker"], horizon)
    return out.select("date", "predicted_close", "lower_bound", "upper_bound",
                      "ticker", "is_forecast")


def components(closes: DataFrame, models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per ticker and date (history and horizon), the two factors of the
    point forecast: the trend in price units and the multiplicative seasonal
    factor (1 plus the yearly and weekly terms, centred over the history), so
    that ``predicted_close = trend * seasonal_factor``."""
    keys = ["ticker"]
    history = closes.select(*keys, "date")
    future = horizon_dates(fittable_last_dates(closes, keys), keys, horizon).select(*keys, "date")
    scored = _with_components(history.unionByName(future), models, keys)
    trend = F.col("y_scale") * F.col("_trend")
    return scored.select(
        "ticker", "date",
        trend.alias("trend"),
        F.col("_mult").alias("seasonal_factor"),
        (trend * F.col("_mult")).alias("predicted_close"),
        (F.col("date") > F.col("last_date")).alias("is_forecast"))


def skipped_tickers(models: DataFrame) -> DataFrame:
    return models.where(F.col("status") != "ok").select("ticker", "n_obs")


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Each ticker's last future row with a display line (two decimals,
    rounded half up)."""
    fut = forecasts.where(F.col("is_forecast"))
    last = fut.groupBy("ticker").agg(F.max_by(
        F.struct("date", "predicted_close", "lower_bound", "upper_bound"), "date").alias("_r"))
    cols = last.select("ticker", "_r.date", "_r.predicted_close", "_r.lower_bound", "_r.upper_bound")

    # round() is half up on the decimal value; %.2f then prints it as is.
    line = F.format_string(
        "%s: previsão final = R$ %.2f (intervalo: %.2f ~ %.2f)", F.col("ticker"),
        F.round("predicted_close", 2), F.round("lower_bound", 2), F.round("upper_bound", 2))
    return cols.withColumn("line", line)
