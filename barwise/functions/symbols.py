"""Symbol helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.numeric import col_of
from barwise.functions.text import trimmed

# Exchange suffix of the listed symbols, e.g. PETR4.SA.
EXCHANGE_SUFFIX = ".SA"


def file_symbol(c: str | Column) -> Column:
    """Name used for per-ticker outputs: every exact, case-sensitive '.SA'
    removed, then lower-cased. White space is kept."""
    return F.lower(F.replace(col_of(c), F.lit(EXCHANGE_SUFFIX), F.lit("")))


def normalized_symbol(c: str | Column) -> Column:
    """A hand-typed symbol made canonical: trimmed, upper-cased, with the
    exchange suffix appended unless it is already there."""
    up = F.upper(trimmed(col_of(c)))
    return F.when(up.endswith(EXCHANGE_SUFFIX), up).otherwise(
        F.concat(up, F.lit(EXCHANGE_SUFFIX)))
