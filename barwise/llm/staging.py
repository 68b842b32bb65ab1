"""Intermediate tables under the shared work folder.

A staged table cuts the lineage: when an executor is lost, later steps read the
files again instead of recomputing everything before them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barwise.session import work_path


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this, a job's shuffle files go when it ends instead of staying
    until the driver happens to collect garbage."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class Staging:
    """Writes tables to a folder of its own and can remove those it wrote."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_path(spark, "staging", f"{name}-{uuid.uuid4().hex}")
        self.written: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}-{len(self.written)}"
        with shuffles_removed(self.spark):
            df.write.parquet(path)
        self.written[path] = name
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove the tables written under these names; nothing may read them later."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in [p for p, name in self.written.items() if name in names]:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
            self.written[path] = ""
