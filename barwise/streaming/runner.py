"""Shared pieces of the streaming jobs.

Every stream is a Structured Streaming query with a checkpoint. Sinks are
written from ``foreachBatch`` so that a replayed micro-batch (after a lost
executor or a restart) overwrites exactly what its first attempt wrote:
per-batch outputs go to a partition named by the batch id, replaced with
dynamic partition overwrite, and merges into keyed tables are idempotent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.session import small_tasks


def stream_glob(folder: str, name: str) -> str:
    """A path matching ``<folder>/<name>.parquet`` whether it is one file or
    a folder of files (file streams need a glob or a folder)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(folder, name))


def source_key(*parts: str) -> str:
    """A short stable name for a source, so each source gets its own
    checkpoint and outputs."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def run_available(stream: DataFrame, handle, checkpoint: str, query_name: str | None = None,
                  output_mode: str = "append") -> None:
    """Process everything available now, in as many micro-batches as the
    source splits it into, then stop."""
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()


@contextmanager
def kept_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Within this, streams keep their state in RocksDB, which processors with
    several kinds of state need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_once(handle):
    """Wrap a ``foreachBatch`` handler that reads its micro-batch several times
    (an emptiness check, keys touched, several outputs): the batch is
    persisted for the call, so its files are read from the source once, and
    released afterwards. A lost executor's blocks are recomputed from the
    source files of the same batch."""
    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            with small_tasks(batch.sparkSession):
                handle(batch, batch_id)
        finally:
            batch.unpersist()
    return wrapped


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of a per-batch table."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``; empty until first written."""
    struct = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    ensure_table(spark, path, struct)
    return spark.read.schema(struct).parquet(path)


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (a replayed batch never
    sees its own first attempt)."""
    return read_or_empty(spark, path, schema).where(F.col("batch_id") < batch_id)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty Parquet table at ``path`` unless one is there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
