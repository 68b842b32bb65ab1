"""Which steps a run has finished, for jobs that may be stopped and started again."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barwise.streaming.runner import read_or_empty

SCHEMA = "run long, step string, rows long"


class Progress:
    """An append-only record at ``path``. A run that lacks steps is continued;
    after a complete one a new run begins, with nothing finished yet."""

    def __init__(self, spark: SparkSession, path: str, steps: list[str]):
        self.spark, self.path = spark, path
        record = read_or_empty(spark, path, SCHEMA)
        self.run = record.agg(F.max("run")).first()[0] or 0
        self.finished = {r["step"]: r["rows"] for r in record.where(F.col("run") == self.run).collect()}
        if set(steps) <= set(self.finished):
            self.run, self.finished = self.run + 1, {}

    def finish(self, *steps: str, rows: int = 0) -> None:
        done = [(self.run, step, rows) for step in steps]
        self.spark.createDataFrame(done, SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self.finished.update(dict.fromkeys(steps, rows))
