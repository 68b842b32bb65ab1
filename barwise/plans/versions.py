"""Tables that readers always see whole.

The data of a table lies in folders that are written once and never changed. A
log beside them lists the folders of each version. New data is written first;
then one small file is added to the log, and with it readers get the new version.
A job stopped before that leaves them the old one, and what it wrote is not read.

A table may consist of parts, such as one per hash bucket. A new version then
only writes the parts that change and names the folders of the others again.
Several tables can be switched together, and older versions stay readable by the
label they were given. Old folders are kept; remove them by the storage's own
rules once no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.streaming.runner import read_or_empty

LOG_SCHEMA = "version long, release string, label string, name string, part string, path string"


class PublishError(RuntimeError):
    """A table read back does not hold the rows that were written."""


class VersionedTables:
    """The tables under one folder. One writer at a time; if two meet, one of
    their versions of a table wins as a whole."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/log", LOG_SCHEMA)

    def newest(self, name: str, label: str | None = None) -> dict[str, str] | None:
        """The folder of each part of the newest version (of those with this
        label), or None if there is none. As many entries as the table has parts."""
        log = self.log().where(F.col("name") == name)
        if label is not None:
            log = log.where(F.col("label") == label)
        last = log.agg(F.max(F.struct("version", "release")).alias("last")).first()["last"]
        if last is None:
            return None
        rows = log.where((F.col("version") == last["version"]) & (F.col("release") == last["release"]))
        return {r["part"]: r["path"] for r in rows.where("path is not null").select("part", "path").collect()}

    def read(self, name: str, schema: StructType | None = None, parts: list[str] | None = None,
             label: str | None = None) -> DataFrame:
        """The newest version of a table or of some of its parts. With a schema, a
        table that does not exist yet counts as empty."""
        folders = self.newest(name, label)
        if folders is None and schema is None:
            raise AnalysisException(f"{self.folder} has no table {name}")
        paths = [path for part, path in sorted((folders or {}).items()) if parts is None or part in parts]
        if not paths:
            if schema is None:
                raise AnalysisException(f"{self.folder} has no rows of {name} to take its columns from")
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema is not None else self.spark.read).parquet(*paths)

    def begin(self, label: str = "") -> Release:
        return Release(self, label)

    def replace(self, name: str, df: DataFrame) -> None:
        release = self.begin()
        release.add(name, df)
        release.commit()


class Release:
    """Tables written for one new version, which readers get with ``commit``."""

    def __init__(self, tables: VersionedTables, label: str):
        self.tables, self.label = tables, label
        self.id = uuid.uuid4().hex
        self.entries: list[tuple[str, str, str | None]] = []
        self.rows: dict[str, int] = {}

    def _write(self, name: str, df: DataFrame, column: str | None = None) -> tuple[str, DataFrame]:
        path = f"{self.tables.folder}/data/{self.id}/{name}"
        written = Observation()
        writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write
        (writer.partitionBy(column) if column else writer).parquet(path)
        stored = self.tables.spark.read.schema(df.schema).parquet(path)
        self.rows[name] = int(written.get.get("rows", 0))
        found = stored.count()
        if found != self.rows[name]:
            raise PublishError(f"{name}: wrote {self.rows[name]} rows but read back {found}")
        return path, stored

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write a whole table; returns it read back."""
        path, stored = self._write(name, df)
        self.entries.append((name, "", path))
        return stored

    def add_parts(self, name: str, df: DataFrame, column: str, replaced: list[str] | None = None) -> DataFrame:
        """Write the parts of a table named by the values of ``column``. The parts
        in ``replaced`` (by default all) make room for them, also where ``df`` has
        no rows; others stay. Returns what was written."""
        path, stored = self._write(name, df, column)
        parts = {str(r[0]) for r in stored.select(column).distinct().collect()}
        entries = {part: f"{path}/{column}={part}" for part in parts}
        if replaced is not None:
            before = self.tables.newest(name) or {}
            entries |= {part: old for part, old in before.items() if part not in parts.union(replaced)}
        self.entries += [(name, part, folder) for part, folder in entries.items() or [("", None)]]
        return stored

    def commit(self) -> None:
        """Switch readers to all added tables at once: one file joins the log."""
        log = self.tables.log()
        version = (log.agg(F.max("version")).first()[0] or 0) + 1
        rows = [Row(version, self.id, self.label, *entry) for entry in self.entries]
        (self.tables.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.tables.folder}/log"))
