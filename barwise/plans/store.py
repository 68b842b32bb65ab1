"""The bar store and its history as tables, kept current by merges.

The store holds the latest known raw bar per (symbol, trade_date). It is a
versioned table with one part per hash bucket of the symbol. A merge reads and
rewrites only the buckets its batch touches, so its cost follows the batch, not
the store, and readers get all of them at once. Each delivery carries a single
symbol, so a batch of a few deliveries touches a few buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.functions.calendar import timestamp_lit
from barwise.operators.latest import NEWEST_FIRST_KEYS, landed_by, nan_as_null, order_key
from barwise.plans.versions import VersionedTables
from barwise.schema import STORE_COLUMNS, VENDOR_BAR_SCHEMA, VENDOR_VALUE_COLUMNS
from barwise.session import small_tasks

STORE_BUCKETS = 64
STORE = "bars"
STORE_SCHEMA = StructType([VENDOR_BAR_SCHEMA[c] for c in STORE_COLUMNS])
KEY = ["symbol", "trade_date"]


def bucket_of(symbol_col: str = "symbol", buckets: int = STORE_BUCKETS):
    return F.pmod(F.xxhash64(F.col(symbol_col)), F.lit(buckets)).cast("int")


def touched_buckets(batch: DataFrame, key: str = "symbol") -> list[str]:
    """Buckets that a batch has rows for; never more than the store has."""
    return [str(r[0]) for r in batch.select(bucket_of(key)).distinct().collect()]


def write_buckets(tables: VersionedTables, name: str, rows: DataFrame, key: str, date: str,
                  replaced: list[str] | None = None) -> None:
    """New contents for the ``replaced`` buckets of a table (by default all). The
    rows of a bucket are spread over one task per year."""
    _replace_parts(tables, name, _dealt(rows, key, date).drop("_year"), replaced)


def _dealt(rows: DataFrame, key: str, date: str) -> DataFrame:
    """Rows with their bucket, those of one bucket and year in one task."""
    return rows.withColumns({"bucket": bucket_of(key), "_year": F.year(date)}).repartition("bucket", "_year")


def _replace_parts(tables: VersionedTables, name: str, bucketed: DataFrame, replaced: list[str] | None) -> None:
    release = tables.begin()
    with small_tasks(bucketed.sparkSession):
        release.add_parts(name, bucketed, "bucket", replaced)
    release.commit()


def newest_in_buckets(bars: DataFrame) -> DataFrame:
    """The newest bar of each key with its bucket, ready to be written.

    Landed rows move once, to the task that writes their bucket and year, and are
    sorted there to find the newest. An aggregate would hold a copy of the order
    key beside each value of each key, in memory and in a shuffle of its own.
    A row without a landing time or delivery is never the newest: a key that has
    no others keeps no values.
    """
    dealt = _dealt(bars, "symbol", "trade_date").withColumn("_order", order_key(bars, NEWEST_FIRST_KEYS))
    place = F.row_number().over(Window.partitionBy("bucket", "_year", *KEY).orderBy(F.col("_order").desc()))
    newest = dealt.withColumn("_place", place).where(F.col("_place") == 1)
    known = [F.when(F.col("_order").isNotNull(), F.col(c)).alias(c) for c in STORE_COLUMNS if c not in KEY]
    return nan_as_null(newest.select(*KEY, *known, "bucket"))


def read_store(spark: SparkSession, path: str, buckets: list[str] | None = None) -> DataFrame:
    return VersionedTables(spark, path).read(STORE, STORE_SCHEMA, buckets)


def build_store(bars: DataFrame, path: str, as_of=None) -> None:
    """Replace the whole store with the bars landed by ``as_of``."""
    _replace_parts(VersionedTables(bars.sparkSession, path), STORE, newest_in_buckets(landed_by(bars, as_of)), None)


def merge_batch(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows and the rows of a batch, the newest of each key.

    The batch's rows compete with the stored row under the same order
    (received_at, then delivery_id); keys the batch does not carry stay as
    stored. Applying the same batch twice gives the same rows. The newest row
    of a union is the newest of the newest rows of its parts, so one
    choice among stored and batch rows does the merge, after one shuffle.
    """
    return newest_in_buckets(store.select(*STORE_COLUMNS).unionByName(batch.select(*STORE_COLUMNS)))


def merge_into_store(spark: SparkSession, batch: DataFrame, path: str) -> list[str]:
    """Merge a batch of vendor rows into the store at ``path``; returns the
    buckets touched. Late rows never overwrite newer ones."""
    touched = touched_buckets(batch)
    if touched:
        merged = merge_batch(read_store(spark, path, touched), batch)
        _replace_parts(VersionedTables(spark, path), STORE, merged, touched)
    return touched


def upsert(spark: SparkSession, bars: DataFrame, path: str, after, until) -> None:
    """Merge the bars landed in (after, until] into the store at ``path``. A
    stopped merge leaves the store as it was."""
    merge_into_store(spark, landed_by(bars, until).where(F.col("received_at") > timestamp_lit(after)), path)


def bar_versions(bars: DataFrame) -> DataFrame:
    """One row per distinct version of each raw bar with its validity.

    Rows are ordered per key by (received_at, delivery_id); a row starts a
    version when any value differs from the previous row (NULL equals NULL,
    NaN counts as NULL). Exact copies share (delivery_id, seq_in_delivery)
    and count once.
    """
    rows = nan_as_null(bars.dropDuplicates(["delivery_id", "seq_in_delivery"]))
    w = Window.partitionBy(*KEY).orderBy(*NEWEST_FIRST_KEYS)
    values = F.struct(*[F.col(c) for c in VENDOR_VALUE_COLUMNS])
    prev = F.lag(values).over(w)
    starts = rows.withColumn("_start", prev.isNull() | ~prev.eqNullSafe(values))
    firsts = starts.where(F.col("_start"))
    w2 = Window.partitionBy(*KEY).orderBy(*NEWEST_FIRST_KEYS)
    versioned = firsts.withColumns({
        "version": F.row_number().over(w2).cast("int"),
        "valid_to": F.lead("received_at").over(w2),
    })
    return versioned.select(
        "symbol", "trade_date", "version", F.col("received_at").alias("valid_from"),
        "valid_to", "delivery_id", "open", "high", "low", "close", "adj_close", "volume")
