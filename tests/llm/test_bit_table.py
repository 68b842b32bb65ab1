"""The bit table marks every key asked for, and few others."""

from __future__ import annotations

from pyspark.sql import functions as F

from barwise.llm import bit_table
from barwise.llm.bit_table import mark


def test_no_key_is_missed(spark, monkeypatch):
    monkeypatch.setattr(bit_table, "BITS", 1 << 20)
    rows = spark.range(5000).select(F.col("id").alias("key"), F.lit("x").alias("text"))
    found = mark(rows, "key", rows.where("key % 7 = 0").select(F.col("key").alias("other")), "found")
    assert found.columns == ["key", "text", "found"] and found.count() == 5000
    marked = {r["key"] for r in found.where("found").collect()}
    assert set(range(0, 5000, 7)) <= marked and len(marked) < 5000 / 7 + 20
    assert mark(rows, "key", rows.where("key < 0").select("key"), "found").where("found").count() == 0
