"""Indicators from kept state: one new bar costs one row of work.

Per ticker, the stream keeps what the next row needs (the last 30 rows and the
compounded return) and, by month, the newest known bar of every session. A bar
later than all others is added to the former and gives one feature row. A late or
corrected bar changes rows that have already gone out: the ticker's rows are then
computed anew from its bars, and those from the changed session on go out again.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from barwise.functions.calendar import timestamp_lit
from barwise.operators.adjust import adjust_prices
from barwise.operators.features import MA_WINDOWS, VOLATILITY_WINDOW, VOLUME_WINDOW
from barwise.operators.latest import date_between, in_symbols, latest_per_key
from barwise.plans.collect import collection_window
from barwise.schema import FEATURE_COLUMNS, RAW_COLUMNS
from barwise.streaming.runner import read_or_empty, write_batch_partition

EPOCH = dt.date(1970, 1, 1)
PRICES = ["open", "high", "low", "close"]
NO_VOLUME = np.iinfo(np.int64).min
#: A bar as kept in the state. Missing prices are NaN.
BAR = np.dtype([("day", "<i4"), ("landed", "<i8"), ("delivery_id", "<i8"), *[(c, "<f8") for c in PRICES], ("volume", "<i8")])
CHANGE_SCHEMA = ("date date, ticker string, open double, high double, low double, close double, volume long, "
                 + ", ".join(f"{c} double" for c in FEATURE_COLUMNS[7:]) + ", gone boolean")


def _ratio(a: float, b: float) -> float | None:
    return a / b if b and math.isfinite(a / b) else None


class Trail:
    """What the next row of a ticker needs from the rows before it."""

    def __init__(self) -> None:
        self.closes: deque[float] = deque(maxlen=max(MA_WINDOWS))
        self.returns: deque[float | None] = deque(maxlen=VOLATILITY_WINDOW)
        self.volumes: deque[int] = deque(maxlen=VOLUME_WINDOW)
        self.compounded: float | None = None
        self.seen_zero = False
        self.last_day = -(10 ** 6)

    def add(self, bar: np.void) -> list[float | None]:
        """The nine indicators of the next complete bar, in published order."""
        close, high, low, volume = (bar[c].item() for c in ("close", "high", "low", "volume"))
        move = _ratio(close, self.closes[-1]) if self.closes else None
        change = None if move is None else move - 1
        if change is not None:
            self.compounded = (1.0 if self.compounded is None else self.compounded) * (1.0 + change)
        cumulative = None if self.seen_zero or self.compounded is None else self.compounded - 1
        self.seen_zero |= close == 0
        self.closes.append(close)
        self.returns.append(change)
        self.volumes.append(volume)
        closes, known = list(self.closes), [r for r in self.returns if r is not None]
        mean_volume = sum(self.volumes) / len(self.volumes)
        spread = _ratio(high - low, low)
        return [*[sum(closes[-n:]) / len(closes[-n:]) for n in MA_WINDOWS], change, cumulative,
                statistics.stdev(known) if len(known) > 1 else None, mean_volume, _ratio(volume, mean_volume),
                None if spread is None else spread * 100]

    def state(self) -> tuple:
        return (list(self.closes), list(self.returns), list(self.volumes), self.compounded, self.seen_zero, self.last_day)

    @classmethod
    def of(cls, state: tuple | None) -> Trail:
        trail = cls()
        if state is not None:
            for kept, values in zip((trail.closes, trail.returns, trail.volumes), state):
                kept.extend(values)
            trail.compounded, trail.seen_zero, trail.last_day = state[3:]
        return trail


def complete(bars: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([~np.isnan(bars[c]) for c in PRICES]) & (bars["volume"] != NO_VOLUME)


def newest(bars: np.ndarray) -> np.ndarray:
    """One bar per day, the one that landed last, in order of days."""
    bars = bars[np.lexsort((bars["delivery_id"], bars["landed"], bars["day"]))]
    return bars[np.append(bars["day"][1:] != bars["day"][:-1], True)] if len(bars) else bars


def _month(day: int) -> int:
    return (EPOCH + dt.timedelta(days=int(day))).replace(day=1).toordinal()


class IndicatorRows(StatefulProcessor):
    """Turns new bars of a ticker into new and changed feature rows."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.trail = handle.getValueState("trail", "closes array<double>, returns array<double>, volumes array<long>, "
                                                   "compounded double, seen_zero boolean, last_day int")
        self.months = handle.getMapState("months", "month int", "bars binary")

    def _store(self, bars: np.ndarray) -> None:
        months = np.array([_month(day) for day in bars["day"]])
        for month in np.unique(months):
            self.months.updateValue((int(month),), (bars[months == month].tobytes(),))

    def _merge(self, bars: np.ndarray) -> np.ndarray:
        """Bars with those already kept for their months, the newest of each day."""
        months = {_month(day) for day in bars["day"]}
        kept = [np.frombuffer(self.months.getValue((m,))[0], BAR) for m in sorted(months) if self.months.containsKey((m,))]
        return newest(np.concatenate([*kept, bars]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = newest(np.concatenate([_bars(frame) for frame in rows]))
        trail = Trail.of(self.trail.get())
        merged = self._merge(new)
        if new["day"][0] > trail.last_day:
            self._store(merged)
            out = [(bar, trail.add(bar)) for bar in new[complete(new)]]
            gone = new[:0]
        else:
            before = newest(np.concatenate([np.frombuffer(value[0], BAR) for value in self.months.values()]))
            self._store(merged)
            bars = newest(np.concatenate([before, new]))
            first, gone = _changed(before, bars)
            trail = Trail()
            every = [(bar, trail.add(bar)) for bar in bars[complete(bars)]]
            out = [row for row in every if row[0]["day"] >= first]
            new = bars
        trail.last_day = int(new["day"][-1])
        self.trail.update(trail.state())
        yield _frame(key[0], out, gone)

    def close(self) -> None:
        pass


def _changed(before: np.ndarray, after: np.ndarray) -> tuple[int, np.ndarray]:
    """The first day whose prices or volume changed, and the bars that were complete
    before and no longer are."""
    known = np.isin(after["day"], before["day"])
    old, new = before, after[known]
    same = np.logical_and.reduce([(old[c] == new[c]) | (np.isnan(old[c]) & np.isnan(new[c])) for c in PRICES])
    same &= old["volume"] == new["volume"]
    days = np.concatenate([new["day"][~same], after["day"][~known]])
    return int(days.min(initial=10 ** 8)), new[complete(old) & ~complete(new)]


def _bars(frame: pd.DataFrame) -> np.ndarray:
    bars = np.empty(len(frame), BAR)
    for column in ("day", "landed", "delivery_id", *PRICES):
        bars[column] = frame[column].to_numpy(dtype=BAR[column], na_value=np.nan if column in PRICES else 0)
    bars["volume"] = [NO_VOLUME if v == "" else int(v) for v in frame["volume"]]
    return bars


def _frame(ticker: str, rows: list[tuple], gone: np.ndarray) -> pd.DataFrame:
    def raw(bar: np.void) -> list:
        return [EPOCH + dt.timedelta(days=int(bar["day"])), ticker, *[bar[c].item() for c in PRICES], bar["volume"].item()]

    empty = [None] * (len(FEATURE_COLUMNS) - 2)
    made = [[*raw(bar), *values, False] for bar, values in rows] + [[*raw(bar)[:2], *empty, True] for bar in gone]
    frame = pd.DataFrame(made, columns=[*FEATURE_COLUMNS, "gone"], dtype=object)
    return frame.astype({"volume": "Int64", **{c: "float64" for c in (*PRICES, *FEATURE_COLUMNS[7:])}, "gone": "bool"})


def indicator_changes(stream: DataFrame, watchlist: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """New and changed feature rows of the watchlist, as vendor bars stream in.
    ``gone`` marks dates whose bar has lost a value and left the table."""
    start, end = collection_window(as_of)
    known = stream.where(F.col("received_at") <= timestamp_lit(as_of)).where(date_between("trade_date", start, end))
    bars = adjust_prices(in_symbols(known, watchlist)).select(
        F.col("symbol").alias("ticker"), F.unix_date("trade_date").alias("day"), F.unix_micros("received_at").alias("landed"),
        "delivery_id", *PRICES,
        # As text, so that a missing value does not turn volumes into fractions.
        F.coalesce(F.col("volume").cast("string"), F.lit("")).alias("volume"))
    return bars.groupBy("ticker").transformWithStateInPandas(IndicatorRows(), CHANGE_SCHEMA, "Update", "None")


def changes_batch(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)
    return handle


def current_indicators(spark, path: str) -> DataFrame:
    """The feature table that the changes written so far add up to."""
    changes = read_or_empty(spark, path, f"{CHANGE_SCHEMA}, batch_id long")
    last = latest_per_key(changes, ["ticker", "date"], ["batch_id"], [*RAW_COLUMNS[2:], *FEATURE_COLUMNS[7:], "gone"])
    return last.where(~F.col("gone")).select(*FEATURE_COLUMNS)
