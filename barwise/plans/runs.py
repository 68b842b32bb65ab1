"""Restartable multi-stage runs: the daily run, incremental features and
the snapshot backfill.

Progress is recorded in the shared work folder; a stopped run resumes at its
first unfinished stage, and a finished run starts over, so that it takes in what
has landed since.
Every output is written in overwrite mode, so a rerun never appends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from barwise.functions.calendar import to_date, utc_day
from barwise.operators.adjust import adjust_prices
from barwise.operators.clean import drop_incomplete
from barwise.operators.features import add_features
from barwise.operators.latest import NEWEST_FIRST_KEYS, in_symbols, latest_per_key, nan_as_null
from barwise.plans.collect import LOOKBACK_DAYS, collect_bars, stage, write_per_ticker
from barwise.plans.forecasting import changed_tickers
from barwise.plans.progress import Progress
from barwise.plans.sinks import TableTarget, publish_and_validate
from barwise.plans.store import touched_buckets, write_buckets
from barwise.plans.versions import VersionedTables
from barwise.schema import FEATURE_COLUMNS, FEATURE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, VENDOR_VALUE_COLUMNS
from barwise.session import room_for_copies, small_tasks

#: Days of a backfill that are written, and lost if it stops, together.
DAYS_PER_WRITE = 5
SNAPSHOTS = "snapshots"
SNAPSHOT_SCHEMA = StructType([StructField("as_of_date", DateType()), *RAW_SCHEMA])


def run_stages(spark: SparkSession, run_dir: str, stages: list[tuple[str, callable]]) -> DataFrame:
    """Run ``(name, fn)`` stages in order; ``fn()`` returns the rows it wrote,
    or None to stop the run there (later stages give no row). Stages that a
    stopped run has finished are not run again."""
    progress, done = Progress(spark, f"{run_dir}/progress", [name for name, _ in stages]), []
    for name, fn in stages:
        rows = progress.finished.get(name)
        if rows is None:
            rows = fn()
            if rows is None:
                break
            progress.finish(name, rows=rows)
        done.append((name, rows))
    return spark.createDataFrame(done, "stage string, rows long")


def daily_run(spark: SparkSession, watchlist: DataFrame, bars: DataFrame, as_of,
              run_dir: str, target: TableTarget, forecast_csv: str,
              fit_forecasts) -> DataFrame:
    """Collect, features, publish and forecast for one instant.

    ``fit_forecasts(closes) -> rows written`` runs the forecast stage. When
    collection finds nothing, nothing is written and later stages give no
    row, so earlier outputs stay untouched.
    """
    raw_path = f"{run_dir}/stocks_raw"
    feat_path = f"{run_dir}/stocks_features"

    def collect():
        staged = stage(spark, collect_bars(watchlist, bars, as_of), f"{run_dir}/_staging/collect")
        if staged is None:
            return None
        staged.write.mode("overwrite").parquet(raw_path)
        stored = spark.read.parquet(raw_path)
        write_per_ticker(stored, f"{run_dir}/per_ticker")
        return stored.count()

    def features():
        raw = spark.read.parquet(raw_path)
        add_features(drop_incomplete(raw)).write.mode("overwrite").parquet(feat_path)
        return spark.read.parquet(feat_path).count()

    def publish():
        counts = publish_and_validate(spark, target, {
            "stocks_raw": spark.read.parquet(raw_path),
            "stocks_features": spark.read.parquet(feat_path),
        })
        return int(counts.agg(F.sum("registros")).first()[0] or 0)

    def forecast():
        closes = spark.read.parquet(feat_path).select("date", "ticker", "close")
        return fit_forecasts(closes)

    return run_stages(spark, run_dir, [
        ("collect", collect), ("features", features), ("publish", publish),
        ("forecast", forecast)])


FEATURES = "stocks_features"


def store_features(tables: VersionedTables, features: DataFrame) -> None:
    """Replace the stored feature table, which has one part per hash bucket of the ticker."""
    write_buckets(tables, FEATURES, features, "ticker", "date")


def update_features(tables: VersionedTables, raw_before: DataFrame, raw_after: DataFrame) -> None:
    """Bring the stored feature table to a later instant, recomputing only changed tickers.

    A ticker is recomputed in full when any of its collected rows changed,
    appeared or vanished, because rolling and cumulative columns depend on
    all earlier rows. Buckets without a changed ticker are neither read nor
    written; within a touched one, the rows of other tickers are carried over.
    """
    tables.replace("changed_tickers", changed_tickers(raw_before, raw_after, [c for c in RAW_COLUMNS if c != "ticker"]))
    changed = tables.read("changed_tickers")
    touched = touched_buckets(changed, "ticker")
    if touched:
        keep = tables.read(FEATURES, FEATURE_SCHEMA, touched).join(changed, "ticker", "left_anti")
        redo = add_features(drop_incomplete(raw_after.join(changed, "ticker", "left_semi")))
        rows = keep.select(*FEATURE_COLUMNS).unionByName(redo.select(*FEATURE_COLUMNS))
        write_buckets(tables, FEATURES, rows, "ticker", "date", touched)


def weekdays_in(start: dt.date, end: dt.date) -> list[dt.date]:
    """Monday-to-Friday dates in [start, end)."""
    out, d = [], start
    while d < end:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def snapshot_rows(watchlist: DataFrame, bars: DataFrame, as_of_dates: list[dt.date],
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Collected bars as of the end of each given day, tagged ``as_of_date``.

    Of the copies of a bar that the same day is the first to see, only the newest
    can be chosen. Each of these few counts from that day until the day that is the
    first to see a newer one. They are dealt out by ticker, and only then copied to
    the as-of days they count on (trade date inside that day's window), so the
    copies are not shuffled.
    """
    if not as_of_dates:
        raise ValueError("no as-of dates")
    days = F.array(*[F.lit(d) for d in sorted(as_of_dates)])
    lo, hi = min(as_of_dates), max(as_of_dates)
    scoped = in_symbols(
        bars.where((F.col("trade_date") >= F.lit(lo - dt.timedelta(days=lookback_days)))
                   & (F.col("trade_date") < F.lit(hi))
                   & (utc_day("received_at") <= F.lit(hi))),
        watchlist)
    seen = F.array_min(F.filter(days, lambda d: utc_day("received_at") <= d))
    landed = latest_per_key(scoped.withColumn("_seen", seen), ["_seen", "symbol", "trade_date"],
                            NEWEST_FIRST_KEYS, VENDOR_VALUE_COLUMNS)
    # Copies without a known order have no received_at here and come last.
    newer = (Window.partitionBy("symbol", "trade_date").orderBy(F.col("received_at").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    dealt = landed.repartition("symbol").withColumn("_until", F.min("_seen").over(newer))
    visible = F.filter(days, lambda d: (F.col("_seen") <= d)
                       & (F.col("_until").isNull() | (d < F.col("_until")))
                       & (F.col("trade_date") < d)
                       & (F.col("trade_date") >= F.date_sub(d, lookback_days)))
    newest = nan_as_null(dealt.withColumn("as_of_date", F.explode(visible)))
    adjusted = adjust_prices(newest)
    return adjusted.select(
        "as_of_date", F.col("trade_date").alias("date"), F.col("symbol").alias("ticker"),
        "open", "high", "low", "close", "volume")


def read_snapshots(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The stored collections of these days, or of all."""
    return VersionedTables(spark, path).read(SNAPSHOTS, SNAPSHOT_SCHEMA, None if days is None else [str(d) for d in days])


def backfill(spark: SparkSession, watchlist: DataFrame, bars: DataFrame,
             start, end, path: str) -> DataFrame:
    """Write one partition per weekday in [start, end) holding that day's
    collection; days with no bars get no partition. A stopped run goes on with
    the days it has not finished; after a complete one, all days are written
    anew. Returns rows and last date per (as_of_date, ticker), read back from
    the table."""
    days = weekdays_in(to_date(start), to_date(end))
    progress = Progress(spark, f"{path.rstrip('/')}_progress/{to_date(start)}_{to_date(end)}", [str(d) for d in days])
    days = [d for d in days if str(d) not in progress.finished]
    for first in range(0, len(days), DAYS_PER_WRITE):
        rows = snapshot_rows(watchlist, bars, days[first:first + DAYS_PER_WRITE])
        written = [str(d) for d in days[first:first + DAYS_PER_WRITE]]
        # The rows come dealt out by ticker (at most one row per session per
        # day), so no single task writes a whole day's collection.
        release = VersionedTables(spark, path).begin()
        with small_tasks(spark), room_for_copies(spark, len(written)):
            release.add_parts(SNAPSHOTS, rows.withColumn("day", F.col("as_of_date")), "day", written)
        release.commit()
        progress.finish(*written)
    stored = read_snapshots(spark, path, weekdays_in(to_date(start), to_date(end)))
    return stored.groupBy("as_of_date", "ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.max("date").alias("last_date"))
