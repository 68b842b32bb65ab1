"""Rows whose key is in another table, told by a bit table of fixed size.

A join moves all rows to where their keys meet, long texts included. Where few rows
have a partner, a bit for each key's hash shows which may have one: the table goes
to all tasks, has the same size for any number of keys, and only rows that it marks
need to move. It never misses a key; some others are marked by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table: 8 MB.
BITS = 1 << 26
_PART_BITS = 8 * 4096


def _place(key: str) -> tuple[Column, Column]:
    code = F.pmod(F.xxhash64(key), F.lit(BITS))
    return F.floor(code / _PART_BITS), code % _PART_BITS


def mark(rows: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column: whether ``key`` may be in the only column of ``keys``."""
    part, bit = _place(keys.columns[0])
    table = keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    part, bit = _place(key)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_part", part).join(F.broadcast(table), "_part", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias(name))
