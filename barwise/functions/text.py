"""Text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(c: Column) -> Column:
    """Without white space at either end: tabs and line ends as well as spaces."""
    return F.btrim(c, F.lit(WHITE_SPACE))
