"""Cleaning of raw bars: first copy per key wins, then incomplete rows go.

Order matters. When the first copy of a (ticker, date) is incomplete, the key
disappears even if a later copy is whole; ``vanished_keys`` reports exactly
those keys.

"First" needs an explicit arrival order, given as a list of sortable columns.
The first row per key is a keyed ``min`` over a struct led by that order.
Spark runs a struct minimum as a sort-based aggregate with a partial step on
the map side; it suits inputs such as parsed CSV lines, while the large
vendor side is reduced with the fixed-width keys of ``operators.latest``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.numeric import is_null_or_nan
from barwise.schema import BAR_VALUE_COLUMNS

KEY = ["ticker", "date"]


def is_complete(columns: list[str] = BAR_VALUE_COLUMNS, nan_free: bool = False) -> Column:
    """True when none of ``columns`` is NULL or NaN.

    With ``nan_free`` the input is known to hold no NaN (collected bars turn
    NaN into NULL), and only NULLs are tested; this keeps the filter small
    when Catalyst pushes it below the adjustment expressions.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c).isNotNull() if nan_free else ~is_null_or_nan(c))
    return cond


def first_per_key(bars: DataFrame, order: list[str], keys: list[str] = KEY) -> DataFrame:
    """The first row of each key in ``order``; other columns are copied.

    Rows tied in ``order`` within a key must be identical.
    """
    values = [c for c in bars.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + values])
    out = bars.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in order + values])


def drop_incomplete(bars: DataFrame, columns: list[str] = BAR_VALUE_COLUMNS,
                    nan_free: bool = False) -> DataFrame:
    """Rows with NULL or NaN in any of ``columns`` removed; zeros and
    negatives stay."""
    return bars.where(is_complete(columns, nan_free))


def clean_bars(bars: DataFrame, order: list[str]) -> DataFrame:
    """Deduplicate on (ticker, date) keeping the first row in ``order``, then
    drop incomplete rows. The order columns are dropped from the result."""
    first = first_per_key(bars, order)
    return drop_incomplete(first).drop(*order)


def sort_bars(bars: DataFrame) -> DataFrame:
    """Ticker, then date, ascending with NULLs last."""
    return bars.orderBy(F.col("ticker").asc_nulls_last(), F.col("date").asc_nulls_last())


def cleaning_audit(raw: DataFrame, nan_free: bool = False) -> DataFrame:
    """Rows and distinct tickers before and after dropping incomplete rows,
    in one pass over the raw rows."""
    kept = is_complete(nan_free=nan_free)
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~kept).alias("rows_removed"),
        F.count_if(kept).alias("rows_kept"),
        F.count_distinct("ticker").alias("tickers_in"),
        F.count_distinct(F.when(kept, F.col("ticker"))).alias("tickers_kept"),
    )


def vanished_keys(bars: DataFrame, order: list[str]) -> DataFrame:
    """Keys whose first row is incomplete while a later row is complete.

    One aggregation per key carries the first row, the first complete row and
    the counts, so no window or self-join is needed.
    """
    complete = is_complete()
    first = F.min(F.struct(*[F.col(c) for c in order],
                           *[F.col(c).alias(c) for c in BAR_VALUE_COLUMNS]))
    first_complete = F.min(F.when(complete, F.struct(
        *[F.col(c) for c in order], F.col("close").alias("close"))))
    grouped = bars.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(complete).alias("complete_copies"),
        first.alias("_first"),
        first_complete.alias("_first_complete"),
    )
    missing_names = F.concat_ws(",", *[
        F.when(is_null_or_nan(F.col("_first")[c]), F.lit(c)) for c in BAR_VALUE_COLUMNS])
    first_is_complete = F.lit(True)
    for c in BAR_VALUE_COLUMNS:
        first_is_complete = first_is_complete & ~is_null_or_nan(F.col("_first")[c])
    return grouped.where(~first_is_complete & (F.col("complete_copies") > 0)).select(
        *KEY, "copies", "complete_copies",
        missing_names.alias("first_missing"),
        F.col("_first_complete")["close"].alias("first_complete_close"),
    )
