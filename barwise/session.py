"""Session settings and the shared work folder.

The library never picks machine-local scratch space on a cluster: outputs that
must outlive a stage (published tables, stream checkpoints, lineage cuts) go
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so that date(T) and hourly windows do not
# depend on the machine, AQE so that joins against small dimension tables turn
# into broadcasts only after their real size is measured, and skew splitting
# for the hot symbol.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "barwise",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


#: Bytes of a table, or of shuffled rows, for a task that holds an entry per key.
KEYED_TASK_BYTES = 16 << 20
# The settings that bound the input and the shuffled rows of one task.
SCANNED_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def _at_most(spark: SparkSession, limits: dict[str, int]) -> Iterator[None]:
    """Within this, these settings, given in bytes, are no larger than their limits."""
    before = {name: spark.conf.get(name) for name in limits}
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, size in before.items():
        spark.conf.set(name, f"{min(in_bytes(size), limits[name])}b")
    try:
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this, jobs deal their input and shuffled rows to more, smaller tasks.

    An aggregate keeps every key of its task in memory, at many times the size
    that the key's row has in a Parquet file. Only jobs that run within this are
    affected, not plans that run later. A file's row groups are never split.
    """
    with _at_most(spark, {SCANNED_BYTES: KEYED_TASK_BYTES, SHUFFLED_BYTES: KEYED_TASK_BYTES}):
        yield


@contextmanager
def room_for_copies(spark: SparkSession, copies: int) -> Iterator[None]:
    """Within this, tasks get few enough shuffled rows to hold this many copies of each."""
    with _at_most(spark, {SHUFFLED_BYTES: KEYED_TASK_BYTES // copies}):
        yield


@contextmanager
def computed_once(*frames: DataFrame) -> Iterator[None]:
    """Within this, each frame is computed at its first use and kept on the executors' disks.

    Spark reads the kept rows in every plan that contains the frame's own plan, also
    where a job builds it anew. They take no memory; those of a lost executor are
    computed again.
    """
    with small_tasks(frames[0].sparkSession):
        for frame in frames:
            frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for frame in frames:
            frame.unpersist()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode (tests, a laptop), a
    fresh folder is created and registered; on a cluster an unset value is an
    error, because a machine-local folder would not survive a lost executor.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; keep its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running barwise jobs on a cluster")
    local_dir = tempfile.mkdtemp(prefix="barwise-")
    spark.sparkContext.setCheckpointDir(local_dir)
    spark.conf.set("spark.checkpoint.dir", local_dir)
    return local_dir


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``work_path(spark, "tables")``."""
    return os.path.join(checkpoint_root(spark), "barwise", *parts)


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for a stage bound by CPU rather than bytes (a numerical fit
    per group): two tasks per core of the cluster, or the configured shuffle
    partitions when that is larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 2 * spark.sparkContext.defaultParallelism)
