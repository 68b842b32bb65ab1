"""Latest known bar per (symbol, trade_date).

A session arrives many times: every delivery whose window covers it carries
it again, and adjusted closes are restated once later splits and dividends are
known. "As known at T" means: among rows landed at or before T, the one of the
latest delivery, ordered by ``received_at`` and then ``delivery_id``.

The choice is a keyed ``max_by`` over a packed, fixed-width order key, so
Spark runs it as a hash aggregate with a map-side partial step: the many
copies of the heavily polled symbol collapse before the shuffle, and no key's
rows are ever gathered or sorted in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.calendar import timestamp_lit
from barwise.functions.numeric import nan_to_null
from barwise.schema import STORE_COLUMNS, VENDOR_VALUE_COLUMNS

DOUBLE_VALUE_COLUMNS = [
    "open", "high", "low", "close", "adj_close", "dividends", "stock_splits",
]

# Order deciding which delivery's copy of a bar is the newest.
NEWEST_FIRST_KEYS = ["received_at", "delivery_id"]


def landed_by(bars: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Rows landed at or before ``as_of`` (all rows when it is None)."""
    if as_of is None:
        return bars
    return bars.where(F.col("received_at") <= timestamp_lit(as_of))


def nan_as_null(bars: DataFrame, columns: Iterable[str] = DOUBLE_VALUE_COLUMNS) -> DataFrame:
    present = set(bars.columns)
    return bars.withColumns({c: nan_to_null(c) for c in columns if c in present})


def _as_long(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name))
    if isinstance(kind, T.DateType):
        return F.unix_date(F.col(name)).cast("long")
    return F.col(name).cast("long")


def order_key(df: DataFrame, order: list[str]) -> Column:
    """One fixed-width, sortable value for up to two integral or time columns.

    Two columns are packed into a DECIMAL(38, 0) as ``a * 10^20 + (b + 2^63)``,
    which sorts like the pair. Fixed-width keys keep the aggregation a hash
    aggregate with a map-side partial step (a struct key would force a sort).
    """
    if len(order) == 1:
        return F.col(order[0])
    if len(order) != 2:
        raise ValueError("order_key packs one or two columns")
    a = _as_long(df, order[0]).cast("decimal(19,0)")
    b = _as_long(df, order[1]).cast("decimal(20,0)")
    return a * F.lit(Decimal(10 ** 20)) + (b + F.lit(Decimal(2 ** 63)))


def latest_per_key(bars: DataFrame, keys: list[str], order: list[str],
                   values: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the row greatest in ``order``.

    Rows equal in ``order`` must be copies (equal in ``values``), which then
    count once. Each column is a ``max_by`` over the same order key, so all
    are taken from the same row.
    """
    keyed = bars.withColumn("_order", order_key(bars, order))
    out = keyed.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.col("_order")).alias(c) for c in order + values])
    return out.select(*keys, *order, *values)


def bar_store(bars: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The latest known raw bar per (symbol, trade_date) landed by ``as_of``.

    Prices are copied as delivered, with NaN turned into NULL; nothing is
    adjusted or cleaned.
    """
    values = [c for c in VENDOR_VALUE_COLUMNS]
    chosen = latest_per_key(
        landed_by(bars, as_of), ["symbol", "trade_date"], NEWEST_FIRST_KEYS,
        values)
    return nan_as_null(chosen).select(*STORE_COLUMNS)


def in_symbols(bars: DataFrame, symbols: Iterable[str] | DataFrame,
               column: str = "symbol") -> DataFrame:
    """Rows whose symbol is in a list or in a one-column DataFrame.

    A Python list becomes an ``IN`` filter pushed into the scan; a DataFrame
    becomes a left-semi join, which Spark broadcasts only after measuring the
    symbol side as small (AQE) and otherwise runs as a shuffle join.
    """
    if isinstance(symbols, DataFrame):
        # A semi join ignores repeated keys, so the symbol side is not deduplicated.
        keys = symbols.select(F.col(symbols.columns[0]).alias(column))
        return bars.join(keys, on=column, how="left_semi")
    wanted = sorted(set(symbols))
    return bars.where(F.col(column).isin(wanted))


def date_between(column: str, start: dt.date, end: dt.date) -> Column:
    """start <= column < end."""
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def scan_bars(bars: DataFrame, symbols: Iterable[str] | DataFrame,
              start: dt.date | str, end: dt.date | str,
              as_of: dt.datetime | str) -> DataFrame:
    """Unadjusted bars of ``symbols`` with start <= trade_date < end as known
    at ``as_of``: one row per (symbol, trade_date)."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    scoped = in_symbols(bars.where(date_between("trade_date", start, end)), symbols)
    return bar_store(scoped, as_of)
