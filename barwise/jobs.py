"""Entry points: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the landed tables as Parquet
(``watchlist``, ``deliveries``, ``vendor_bars``, ``csv_lines``). Every other
input is a keyword parameter whose default is stated here, so a run is
reproducible; pass other instants, windows or lists as keywords.

Functions that publish (tables, CSV folders, stream sinks) write under the
shared work folder of the session (``spark.checkpoint.dir``) and return what
they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.symbols import file_symbol
from barwise.operators import adjust as adjust_ops
from barwise.operators import analytics, comparisons, correlation, quality
from barwise.operators import clean as clean_ops
from barwise.operators import features as feature_ops
from barwise.operators import history, profiles, suspects
from barwise.operators import latest as latest_ops
from barwise.plans import collect as collect_plan
from barwise.plans import combine as combine_plan
from barwise.functions.calendar import to_date, to_utc
from barwise.operators import forecast as fc
from barwise.plans import forecasting, releases, requests, runs, sinks
from barwise.plans.sinks import TableTarget, replace_csv
from barwise.plans import store as store_plan
from barwise.plans.versions import VersionedTables
from barwise.session import computed_once, small_tasks, work_path
from barwise.streaming import bars as stream_bars
from barwise.streaming import csv_ingest, indicators, monitors
from barwise.streaming.runner import kept_in_rocksdb, read_or_empty, read_stream, run_available, source_key
from barwise.schema import (
    CSV_LINE_SCHEMA, DELIVERY_SCHEMA, FEATURE_COLUMNS, FEATURE_SCHEMA, RAW_COLUMNS,
    RAW_SCHEMA, VENDOR_BAR_SCHEMA)
from barwise.sources import batches
from barwise.sources import csv_lines as csv_src
from barwise.sources import tables

# Default run instant: every query "as of T" uses it unless told otherwise.
AS_OF = "2026-12-31T00:00:00+00:00"
# An earlier run, for queries comparing two instants (T0/T1, T1/T2).
EARLIER_AS_OF = "2026-10-01T00:00:00+00:00"
# Date range and symbols of the default bar scan.
SCAN_START = dt.date(2025, 1, 1)
SCAN_END = dt.date(2026, 1, 1)


# ---------------------------------------------------------------- inputs

def collected(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return collect_plan.collect_bars(
        tables.watchlist(spark, tables_dir), tables.vendor_bars(spark, tables_dir), as_of)


def cleaned(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Collected bars with incomplete rows dropped (keys are already unique;
    collection turns NaN into NULL)."""
    return clean_ops.drop_incomplete(collected(spark, tables_dir, as_of), nan_free=True)


def features(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return feature_ops.add_features(cleaned(spark, tables_dir, as_of))


def stacked(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    parsed = csv_src.parse_csv_files(tables.csv_lines(spark, tables_dir))
    return combine_plan.union_bars(collected(spark, tables_dir, as_of), parsed)


def _stored(spark: SparkSession, tables_dir: str, name: str, result: DataFrame) -> DataFrame:
    """``result`` written under the work folder and read back. Its tasks are kept
    small: it has a key for each symbol and session."""
    path = work_path(spark, name, source_key(tables_dir))
    with small_tasks(spark):
        result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- scans

def scan_bars(spark: SparkSession, tables_dir: str, symbols=None,
              start=SCAN_START, end=SCAN_END, as_of=AS_OF) -> DataFrame:
    """Unadjusted bars of a symbol list in [start, end) as known at T.

    By default the symbols are those of the watchlist, taken as a
    one-column DataFrame (a semi join), never collected to the driver.
    """
    bars = tables.vendor_bars(spark, tables_dir)
    if symbols is None:
        symbols = tables.watchlist(spark, tables_dir).select("symbol")
    return latest_ops.scan_bars(bars, symbols, start, end, as_of)


def latest_store(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The bar store as a lazy plan (nothing written)."""
    return latest_ops.bar_store(tables.vendor_bars(spark, tables_dir), as_of)


def adjust_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies share (delivery_id, seq_in_delivery); one of each is kept.
    rows = tables.vendor_bars(spark, tables_dir).dropDuplicates(["delivery_id", "seq_in_delivery"])
    out = adjust_ops.adjust_prices(rows, flag="adjusted")
    return out.select("delivery_id", "seq_in_delivery", "symbol", "trade_date",
                      "open", "high", "low", "close", "volume", "adjusted")


def collect_bars(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Collects, writes the whole table and one CSV folder per ticker, writes
    the report of watchlist symbols without bars, and returns the table read
    back. When no symbol has bars nothing is written and the result is empty."""
    base = work_path(spark, "collect", source_key(tables_dir))
    result = collect_plan.run_collect(
        spark, tables.watchlist(spark, tables_dir), tables.deliveries(spark, tables_dir),
        tables.vendor_bars(spark, tables_dir), as_of,
        f"{base}/stocks_raw", f"{base}/per_ticker", staging_path=f"{base}/_staging")
    if result.bars is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    result.missing.write.mode("overwrite").parquet(f"{base}/missing_symbols")
    return result.bars


def missing_symbols(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return collect_plan.missing_symbols(
        tables.watchlist(spark, tables_dir), tables.deliveries(spark, tables_dir),
        tables.vendor_bars(spark, tables_dir), as_of)


def fetch_plan(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Date ranges still to be requested for the watchlist."""
    return requests.fetch_plan(tables.watchlist(spark, tables_dir), tables.deliveries(spark, tables_dir), as_of)


def collect_batches(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Writes the bars of downloads of many symbols as one table, the newest per
    ticker and date, and a report of requested symbols without bars beside it.
    Returns the table read back; without any bar nothing is replaced."""
    base = work_path(spark, "batches", source_key(tables_dir))
    downloads = tables.read_table(spark, tables_dir, "batch_downloads")
    landed = batches.batch_bars(downloads, tables.read_table(spark, tables_dir, "batch_rows"), as_of)
    bars = collect_plan.stage(spark, landed, f"{base}/_staging")
    if bars is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    newest = latest_ops.latest_per_key(bars, ["ticker", "date"], ["received_at", "batch_id"], RAW_COLUMNS[2:])
    newest.select(*RAW_COLUMNS).write.mode("overwrite").parquet(f"{base}/stocks_raw")
    batches.symbols_without_bars(downloads, bars, as_of).write.mode("overwrite").parquet(f"{base}/missing_symbols")
    return spark.read.parquet(f"{base}/stocks_raw")


def head_bars(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    return collected(spark, tables_dir, as_of).orderBy("ticker", "date").limit(n)


# ---------------------------------------------------------------- CSV files

def parse_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_src.parse_csv_files(tables.csv_lines(spark, tables_dir))


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_src.csv_rejects(tables.csv_lines(spark, tables_dir))


def csv_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_src.csv_file_summary(tables.csv_lines(spark, tables_dir))


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_src.csv_type_inference(tables.csv_lines(spark, tables_dir))


def union_bars(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return combine_plan.drop_order(stacked(spark, tables_dir, as_of))


def dedup_bars(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return combine_plan.dedup_bars(stacked(spark, tables_dir, as_of))


def clean_bars(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    out = combine_plan.combined_clean(stacked(spark, tables_dir, as_of))
    return clean_ops.sort_bars(out.select(*RAW_COLUMNS))


def combined_features(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return combine_plan.combined_features(stacked(spark, tables_dir, as_of))


def vanished_keys(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return combine_plan.combined_vanished_keys(stacked(spark, tables_dir, as_of))


# ---------------------------------------------------------------- features

def transform_features(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Cleans the collected bars, adds the nine indicators, replaces the
    feature table and writes the cleaning audit beside it; returns the table
    read back. The collected bars are staged once, so the audit and the
    features do not collect twice."""
    base = work_path(spark, "transform", source_key(tables_dir))
    collected(spark, tables_dir, as_of).write.mode("overwrite").parquet(f"{base}/stage_raw")
    raw = spark.read.parquet(f"{base}/stage_raw")
    clean_ops.cleaning_audit(raw, nan_free=True).write.mode("overwrite").parquet(f"{base}/audit")
    feature_ops.add_features(clean_ops.drop_incomplete(raw, nan_free=True)) \
        .write.mode("overwrite").parquet(f"{base}/stocks_features")
    return spark.read.parquet(f"{base}/stocks_features")


def symbol_range_features(spark: SparkSession, tables_dir: str, symbols: DataFrame | list[str] | None = None,
                          start=None, end=None, as_of=AS_OF) -> DataFrame:
    """Features of a list of symbols over trade dates in [start, end); by
    default the list and dates of ``transform_features``. Indicators start
    afresh at ``start``. Writes one CSV folder per ticker, the feature table and
    a report of listed symbols without bars; without any bar nothing is replaced."""
    first, last = collect_plan.collection_window(as_of)
    if symbols is None:
        symbols = tables.watchlist(spark, tables_dir).select("symbol")
    elif not isinstance(symbols, DataFrame):
        symbols = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    base = work_path(spark, "symbol_range", source_key(tables_dir))
    bars = collect_plan.stage(spark, collect_plan.collect_range(
        symbols, tables.vendor_bars(spark, tables_dir), to_date(start or first), to_date(end or last), as_of), f"{base}/_staging")
    if bars is None:
        return spark.createDataFrame([], FEATURE_SCHEMA)
    collect_plan.write_per_ticker(bars, f"{base}/per_ticker")
    listed = symbols.select(F.col(symbols.columns[0]).alias("ticker")).where("ticker is not null").distinct()
    listed.join(bars, "ticker", "left_anti").write.mode("overwrite").parquet(f"{base}/missing_symbols")
    feature_ops.add_features(clean_ops.drop_incomplete(bars, nan_free=True)) \
        .write.mode("overwrite").parquet(f"{base}/stocks_features")
    return spark.read.parquet(f"{base}/stocks_features")


# The day whose prices the feature history is stated in.
ADJUSTED_TO = dt.date(2026, 12, 31)


def adjusted_feature_history(spark: SparkSession, tables_dir: str, as_of=AS_OF, adjusted_to=ADJUSTED_TO) -> DataFrame:
    """Features over all stored bars in prices of one fixed day, so restated
    adjusted closes never move old indicators."""
    bars = _stored(spark, tables_dir, "bars_with_actions", history.bars_with_actions(tables.vendor_bars(spark, tables_dir), as_of))
    adjusted = history.adjust_to_date(bars, to_date(adjusted_to))
    return feature_ops.add_features(clean_ops.drop_incomplete(adjusted, nan_free=True))


def cleaning_audit(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return clean_ops.cleaning_audit(collected(spark, tables_dir, as_of), nan_free=True)


def tail_features(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = 5) -> DataFrame:
    cols = ["date", "ticker", "close", *FEATURE_COLUMNS[7:]]
    last = (features(spark, tables_dir, as_of).select(*cols)
            .orderBy(F.col("ticker").desc(), F.col("date").desc()).limit(n))
    return last.orderBy("ticker", "date")


def rolling_volatility(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                       window: int = 21) -> DataFrame:
    return feature_ops.rolling_volatility(cleaned(spark, tables_dir, as_of), window)


def volume_average(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                   window: int = 21) -> DataFrame:
    return feature_ops.volume_average(cleaned(spark, tables_dir, as_of), window)


def latest_indicators(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    feats = features(spark, tables_dir, as_of)
    return latest_ops.latest_per_key(
        feats, ["ticker"], ["date"], [c for c in FEATURE_COLUMNS if c not in ("ticker", "date")]
    ).select(*FEATURE_COLUMNS)


def ticker_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies share (delivery_id, seq_in_delivery): count distinct pairs, after
    # projecting to the three key columns so the shuffle stays narrow.
    rows = (tables.vendor_bars(spark, tables_dir)
            .select("symbol", "delivery_id", "seq_in_delivery").distinct())
    per_symbol = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
    named = per_symbol.withColumn("file_symbol", file_symbol("symbol"))
    clashes = named.groupBy("file_symbol").agg(F.count(F.lit(1)).alias("_n"))
    return (named.join(clashes, "file_symbol")
            .select("symbol", "file_symbol", (F.col("_n") > 1).alias("collides"), "bars"))


# ---------------------------------------------------------------- analytics

def top_movers(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.top_movers(features(spark, tables_dir, as_of))


def volume_spikes(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                  ratio: float = 3.0) -> DataFrame:
    return analytics.volume_spikes(features(spark, tables_dir, as_of), ratio)


def sector_returns(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.sector_returns(features(spark, tables_dir, as_of),
                                    tables.watchlist(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.market_breadth(features(spark, tables_dir, as_of))


def ma_crossovers(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.ma_crossovers(features(spark, tables_dir, as_of))


def monthly_bars(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.monthly_bars(features(spark, tables_dir, as_of))


def max_drawdown(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.max_drawdown(features(spark, tables_dir, as_of))


def business_day_closes(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.business_day_closes(features(spark, tables_dir, as_of))


def weekday_returns(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.weekday_returns(features(spark, tables_dir, as_of))


def ticker_return_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.ticker_return_summary(features(spark, tables_dir, as_of))


def ticker_last_dates(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.ticker_last_dates(features(spark, tables_dir, as_of))


def return_quantiles(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return analytics.return_quantiles(features(spark, tables_dir, as_of))


def return_correlations(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                        tickers=None) -> DataFrame:
    """Pairwise return correlations over a ticker list; by default the
    watchlist symbols, passed as a DataFrame (never collected)."""
    if tickers is None:
        tickers = tables.watchlist(spark, tables_dir).select("symbol")
    return correlation.return_correlations(features(spark, tables_dir, as_of), tickers)


# ---------------------------------------------------------------- deliveries and quality

def delivery_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.delivery_status_counts(tables.deliveries(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_deliveries(tables.deliveries(spark, tables_dir),
                                   tables.vendor_bars(spark, tables_dir))


def error_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.error_kinds(tables.deliveries(spark, tables_dir))


def delivery_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.delivery_latency_quantiles(tables.deliveries(spark, tables_dir))


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.delivery_reconciliation(tables.deliveries(spark, tables_dir),
                                           tables.vendor_bars(spark, tables_dir))


def bar_price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "bar_price_conflicts", quality.bar_price_conflicts(tables.vendor_bars(spark, tables_dir)))


def corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.corporate_actions(tables.vendor_bars(spark, tables_dir))


def bar_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bar_quality_flags(tables.vendor_bars(spark, tables_dir))


def quarantine_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the accepted rows and the quarantine as two tables and returns
    the quarantine read back."""
    accepted, rejected = quality.quarantine_bars(
        tables.vendor_bars(spark, tables_dir), tables.deliveries(spark, tables_dir))
    base = work_path(spark, "quarantine", source_key(tables_dir))
    accepted.write.mode("overwrite").parquet(f"{base}/accepted")
    rejected.write.mode("overwrite").parquet(f"{base}/quarantined")
    return spark.read.parquet(f"{base}/quarantined")


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir, "symbol_coverage", quality.symbol_coverage(tables.vendor_bars(spark, tables_dir)))


def missing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_sessions(tables.vendor_bars(spark, tables_dir))


def stale_symbols(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    return quality.stale_symbols(tables.watchlist(spark, tables_dir),
                                 tables.vendor_bars(spark, tables_dir), as_of, k)


def watchlist_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.watchlist_resolution(tables.watchlist(spark, tables_dir),
                                        tables.deliveries(spark, tables_dir))


def symbol_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspects.symbol_suggestions(tables.watchlist(spark, tables_dir), tables.deliveries(spark, tables_dir))


# Ratios of the share splits to look for: two-for-one and so on, and reverse splits.
SPLIT_RATIOS = (2.0, 3.0, 4.0, 5.0, 10.0, 0.5, 0.2, 0.1)


def unreported_splits(spark: SparkSession, tables_dir: str, as_of=AS_OF, ratios=SPLIT_RATIOS) -> DataFrame:
    return suspects.unreported_splits(tables.vendor_bars(spark, tables_dir), as_of, list(ratios))


def bad_ticks(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Writes the collected bars without bad prices as one table and those with one
    as another, and returns the bad prices."""
    tables_ = VersionedTables(spark, work_path(spark, "bad_ticks", source_key(tables_dir)))
    release = tables_.begin()
    judged = release.add("judged", suspects.judged_ticks(collected(spark, tables_dir, as_of)))
    release.add("stocks_raw", judged.where(F.size("bad") == 0).select(*RAW_COLUMNS))
    release.add("set_aside", judged.where(F.size("bad") > 0).select(*RAW_COLUMNS))
    release.add("bad_ticks", suspects.bad_ticks(judged))
    release.commit()
    return tables_.read("bad_ticks")


# Date ranges to profile by default: two years and the months of the second.
PROFILE_RANGES = ((dt.date(2025, 1, 1), dt.date(2026, 1, 1)), (dt.date(2026, 1, 1), dt.date(2027, 1, 1)),
                  *[(dt.date(2026, m, 1), dt.date(2026 + m // 12, m % 12 + 1, 1)) for m in range(1, 13)])


def range_profiles(spark: SparkSession, tables_dir: str, as_of=AS_OF, ranges=PROFILE_RANGES) -> DataFrame:
    """Stores one summary per session of the feature table and profiles date ranges
    from the summaries alone."""
    tables_ = VersionedTables(spark, work_path(spark, "profiles", source_key(tables_dir)))
    tables_.replace("sessions", profiles.session_summaries(features(spark, tables_dir, as_of)))
    return profiles.range_profiles(tables_.read("sessions"), [(to_date(a), to_date(b)) for a, b in ranges])


def approx_symbols_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_symbols_per_session(tables.vendor_bars(spark, tables_dir))


def approx_top_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_top_symbols(tables.vendor_bars(spark, tables_dir))


def reconstructed_adjustment(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return adjust_ops.reconstructed_adjustment(latest_store(spark, tables_dir, as_of))


def csv_vendor_diff(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    parsed = csv_src.parse_csv_files(tables.csv_lines(spark, tables_dir))
    return comparisons.csv_vendor_diff(parsed, latest_store(spark, tables_dir, as_of))


# ---------------------------------------------------------------- stores and history

def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the version history as a table and returns it read back."""
    path = work_path(spark, "bar_versions", source_key(tables_dir))
    store_plan.bar_versions(tables.vendor_bars(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bar_store(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Writes the bar store as a table keyed by (symbol, trade_date) and
    returns it read back."""
    path = work_path(spark, "bar_store", source_key(tables_dir))
    store_plan.build_store(tables.vendor_bars(spark, tables_dir), path, as_of)
    return store_plan.read_store(spark, path)


def upsert_bar_store(spark: SparkSession, tables_dir: str, before=EARLIER_AS_OF,
                     until=AS_OF) -> DataFrame:
    """Builds the store at ``before``, merges the deliveries landed up to
    ``until`` into it, and returns the merged store."""
    bars = tables.vendor_bars(spark, tables_dir)
    path = work_path(spark, "bar_store_upsert", source_key(tables_dir))
    store_plan.build_store(bars, path, before)
    store_plan.upsert(spark, bars, path, before, until)
    return store_plan.read_store(spark, path)


def incremental_features(spark: SparkSession, tables_dir: str, before=EARLIER_AS_OF,
                         until=AS_OF) -> DataFrame:
    """Stores the features at ``before``, then brings them to ``until``
    recomputing only tickers whose collected bars changed. Each instant is
    collected once; ``features`` uses the same bars."""
    tables_ = VersionedTables(spark, work_path(spark, "incremental_features", source_key(tables_dir)))
    raw_before, raw_until = collected(spark, tables_dir, before), collected(spark, tables_dir, until)
    with computed_once(raw_before, raw_until):
        runs.store_features(tables_, features(spark, tables_dir, before))
        runs.update_features(tables_, raw_before, raw_until)
    cols = ["date", "ticker", "close", *FEATURE_COLUMNS[7:], "open", "high", "low", "volume"]
    return tables_.read(runs.FEATURES, FEATURE_SCHEMA).select(*cols)


BACKFILL_START = dt.date(2026, 12, 14)
BACKFILL_END = dt.date(2026, 12, 26)


def backfill_snapshots(spark: SparkSession, tables_dir: str, start=BACKFILL_START,
                       end=BACKFILL_END) -> DataFrame:
    path = work_path(spark, "backfill_snapshots", source_key(tables_dir))
    return runs.backfill(spark, tables.watchlist(spark, tables_dir),
                         tables.vendor_bars(spark, tables_dir), start, end, path)


# ---------------------------------------------------------------- forecasts

def _closes(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return features(spark, tables_dir, as_of).select("date", "ticker", "close")


def _staged_closes(spark: SparkSession, tables_dir: str, path: str, as_of=AS_OF) -> DataFrame:
    """Closes written once and read back, for jobs that fit and then score in
    separate writes: each would otherwise rerun collection and features over
    the landed data."""
    _closes(spark, tables_dir, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_table(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Forecast rows as a lazy plan (nothing written)."""
    return fc.forecast_table(_closes(spark, tables_dir, as_of))


def forecast_closes(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Fits, writes the forecast table and file, and returns the table read
    back. Tickers with fewer than two rows are listed in the skipped report
    beside the table."""
    base = work_path(spark, "forecast", source_key(tables_dir))
    target = TableTarget("parquet", f"{base}/tables")
    closes = _staged_closes(spark, tables_dir, f"{base}/_staging/closes", as_of)
    run = forecasting.run_forecast(spark, closes, target, f"{base}/stocks_forecast_csv")
    run.skipped.write.mode("overwrite").parquet(f"{base}/skipped")
    return run.forecasts


def forecast_stored_features(spark: SparkSession, tables_dir: str, target: TableTarget | None = None) -> DataFrame:
    """Forecasts from the published feature table as it stands; landed bars are
    not read. Replaces the forecast table and file, and writes the end of each
    ticker's forecast and the skipped tickers beside them. Without a published
    table it fails before it replaces anything."""
    target = target or _published(spark, tables_dir)
    base = work_path(spark, "forecast_stored", source_key(tables_dir))
    closes = target.read(spark, "stocks_features").select("date", "ticker", "close")
    run = forecasting.run_forecast(spark, closes, target, f"{base}/stocks_forecast_csv")
    fc.forecast_summary(run.forecasts).write.mode("overwrite").parquet(f"{base}/summary")
    run.skipped.write.mode("overwrite").parquet(f"{base}/skipped")
    return run.forecasts


def dashboard_series(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Writes prices, indicators and forecasts of every ticker on one time line,
    with its company and sector, and returns the table read back."""
    base = work_path(spark, "dashboard", source_key(tables_dir))
    features(spark, tables_dir, as_of).write.mode("overwrite").parquet(f"{base}/_staging")
    known = spark.read.parquet(f"{base}/_staging")
    forecasts = fc.forecast_table(known.select("date", "ticker", "close"))
    named = tables.watchlist(spark, tables_dir).select(F.col("symbol").alias("ticker"), "company", "sector")
    series = (known.join(forecasts, ["ticker", "date"], "full").join(named, "ticker", "left")
              .withColumn("is_forecast", F.coalesce("is_forecast", F.lit(False))))
    series.select("ticker", "company", "sector", "date", "is_forecast", *FEATURE_COLUMNS[2:],
                  "predicted_close", "lower_bound", "upper_bound").write.mode("overwrite").parquet(f"{base}/series")
    return spark.read.parquet(f"{base}/series")


def ticker_models(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One stored model row per ticker: status, span, scale, trend,
    changepoints and seasonal coefficients."""
    path = work_path(spark, "ticker_models", source_key(tables_dir))
    fc.fit_models(_closes(spark, tables_dir, as_of)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_components(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Trend and seasonal factor behind every forecast row, per ticker and
    date, to explain a prediction and check the scorer apart from the fit."""
    closes = _closes(spark, tables_dir, as_of)
    return fc.components(closes, fc.fit_models(closes))


def forecast_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return fc.forecast_summary(forecast_table(spark, tables_dir, as_of))


def forecast_dates(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return fc.forecast_dates(_closes(spark, tables_dir, as_of))


def future_forecasts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return forecast_table(spark, tables_dir, as_of).where(F.col("is_forecast"))


def forecast_accuracy(spark: SparkSession, tables_dir: str, made_at=EARLIER_AS_OF,
                      known_at=AS_OF) -> DataFrame:
    fut = forecast_table(spark, tables_dir, made_at).where(F.col("is_forecast"))
    acc = forecasting.accuracy(fut, features(spark, tables_dir, known_at))
    return acc.select("ticker", F.col("n").alias("matched"), "mae", "mape", "coverage")


def forecast_fit_quality(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    hist = forecast_table(spark, tables_dir, as_of).where(~F.col("is_forecast"))
    acc = forecasting.accuracy(hist, features(spark, tables_dir, as_of), with_bias=True)
    return acc.select("ticker", F.col("n").alias("rows"), "mae", "bias", "mape", "coverage")


def forecast_uncertainty(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return forecasting.uncertainty(forecast_table(spark, tables_dir, as_of),
                                   features(spark, tables_dir, as_of))


BACKTEST_CUTOFFS = (dt.date(2026, 3, 31), dt.date(2026, 6, 30), dt.date(2026, 9, 30))


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                      cutoffs=BACKTEST_CUTOFFS) -> DataFrame:
    return forecasting.backtest(_closes(spark, tables_dir, as_of), list(cutoffs))


# Prior scales of trend changes to choose from; the middle one is the default.
PRIOR_SCALES = (0.01, 0.05, 0.25)


def tune_forecasts(spark: SparkSession, tables_dir: str, as_of=AS_OF, prior_scales=PRIOR_SCALES,
                   cutoffs=BACKTEST_CUTOFFS) -> DataFrame:
    """Compares prior scales by backtest, then writes the forecast of every ticker
    fitted with its best one. Returns the comparison, read back."""
    base = work_path(spark, "tuned", source_key(tables_dir))
    closes = _staged_closes(spark, tables_dir, f"{base}/_staging/closes", as_of)
    tables_ = VersionedTables(spark, f"{base}/tables")
    tables_.replace("prior_scales", forecasting.compare_prior_scales(closes, list(cutoffs), list(prior_scales)))
    compared = tables_.read("prior_scales")
    forecasting.run_forecast(spark, forecasting.with_chosen_scale(closes, compared),
                             TableTarget("parquet", f"{base}/tables"), f"{base}/stocks_forecast_csv")
    return compared.select("ticker", "prior_scale", "matched", "mae", "chosen")


def calibrated_forecasts(spark: SparkSession, tables_dir: str, as_of=AS_OF, cutoffs=BACKTEST_CUTOFFS) -> DataFrame:
    """Writes future forecasts with bounds set from past errors, and beside them the
    share of closes that such bounds held after the latest cutoff, per step."""
    base = work_path(spark, "calibrated", source_key(tables_dir))
    closes = _staged_closes(spark, tables_dir, f"{base}/_staging/closes", as_of)
    tables_ = VersionedTables(spark, f"{base}/tables")
    tables_.replace("past_forecasts", forecasting.past_forecasts(closes, list(cutoffs)))
    past = tables_.read("past_forecasts")
    release = tables_.begin()
    release.add("held_out_coverage", forecasting.held_out_coverage(past, [to_date(c) for c in cutoffs]))
    release.add("stocks_forecast", forecasting.calibrated(forecasting.future_steps(closes), forecasting.error_widths(past)).select(
        "date", "ticker", "step", "predicted_close", "lower_bound", "upper_bound"))
    release.commit()
    return tables_.read("stocks_forecast")


def forecast_refresh(spark: SparkSession, tables_dir: str, before=EARLIER_AS_OF,
                     until=AS_OF) -> DataFrame:
    """Stores the forecast at ``before``, then refits only the tickers whose
    closes changed by ``until``; writes the table and the file."""
    base = work_path(spark, "forecast_refresh", source_key(tables_dir))
    target = TableTarget("parquet", f"{base}/tables")
    closes_before = _staged_closes(spark, tables_dir, f"{base}/_staging/closes_before", before)
    closes_until = _staged_closes(spark, tables_dir, f"{base}/_staging/closes_until", until)
    first = forecasting.run_forecast(spark, closes_before, target, f"{base}/stocks_forecast_csv")
    refreshed = forecasting.refresh_forecasts(first.forecasts, closes_before, closes_until)
    target.write(refreshed, "stocks_forecast_next")
    stored = target.read(spark, "stocks_forecast_next")
    target.write(stored, "stocks_forecast")
    stored = target.read(spark, "stocks_forecast")
    replace_csv(stored, f"{base}/stocks_forecast_csv")
    return stored


def table_profile(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Rows and tickers of a run's three tables. Bars are collected once and staged;
    a feature table has the rows of the cleaned bars."""
    stage = work_path(spark, "profile_stage", source_key(tables_dir))
    collected(spark, tables_dir, as_of).write.mode("overwrite").parquet(stage)
    raw = spark.read.parquet(stage)
    clean = clean_ops.drop_incomplete(raw, nan_free=True)
    parts = {"stocks_raw": raw, "stocks_features": clean, "stocks_forecast": forecasting.forecast_keys(clean)}
    out = None
    for name, df in parts.items():
        one = df.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("ticker").alias("tickers")).select(
            F.lit(name).alias("table_name"), "rows", "tickers")
        out = one if out is None else out.unionByName(one)
    return out


def _published(spark: SparkSession, tables_dir: str) -> TableTarget:
    return TableTarget("parquet", work_path(spark, "published", source_key(tables_dir)))


def publish_tables(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                   target: TableTarget | None = None) -> DataFrame:
    """Replaces the raw and feature tables in ``target`` (by default Parquet
    tables under the work folder) and returns per-ticker counts read back."""
    target = target or _published(spark, tables_dir)
    base = work_path(spark, "publish_stage", source_key(tables_dir))
    collected(spark, tables_dir, as_of).write.mode("overwrite").parquet(f"{base}/raw")
    raw = spark.read.parquet(f"{base}/raw")
    return sinks.publish_and_validate(spark, target, {
        "stocks_raw": raw,
        "stocks_features": feature_ops.add_features(clean_ops.drop_incomplete(raw)),
    })


def table_releases(spark: SparkSession, tables_dir: str, instants=(EARLIER_AS_OF, AS_OF)) -> DataFrame:
    """Publishes the raw, feature and forecast tables of each instant together, in
    the order given, and returns the size of every table released, read back."""
    tables_ = VersionedTables(spark, work_path(spark, "releases", source_key(tables_dir)))
    for as_of in instants:
        releases.release_run(tables_, collected(spark, tables_dir, as_of), as_of)
    return releases.released(tables_, list(instants))


def csv_roundtrip(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    path = work_path(spark, "stocks_features_csv", source_key(tables_dir))
    replace_csv(features(spark, tables_dir, as_of), path)
    return sinks.read_csv(spark, path, FEATURE_SCHEMA)


def daily_run(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Collect, features, publish and forecast as one restartable run whose
    progress is kept under the work folder, one folder per instant."""
    stamp = to_utc(as_of).strftime("%Y%m%dT%H%M%S")
    run_dir = work_path(spark, "daily_run", source_key(tables_dir), stamp)
    target = TableTarget("parquet", f"{run_dir}/tables")

    def fit(closes: DataFrame) -> int:
        return forecasting.run_forecast(spark, closes, target,
                                        f"{run_dir}/stocks_forecast_csv").rows

    return runs.daily_run(spark, tables.watchlist(spark, tables_dir),
                          tables.vendor_bars(spark, tables_dir), as_of, run_dir, target,
                          f"{run_dir}/stocks_forecast_csv", fit)


# ---------------------------------------------------------------- streams

def _stream_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    return work_path(spark, "streams", name, source_key(tables_dir))


def stream_latest_bars(spark: SparkSession, tables_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams vendor bars into the bucketed bar store and returns the store."""
    base = _stream_dir(spark, "latest_bars", tables_dir)
    stream = read_stream(spark, tables_dir, "vendor_bars", VENDOR_BAR_SCHEMA, max_files_per_trigger)
    run_available(stream, stream_bars.latest_bars_batch(f"{base}/store"), f"{base}/checkpoint")
    return store_plan.read_store(spark, f"{base}/store")


def stream_delivery_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _stream_dir(spark, "delivery_monitor", tables_dir)
    stream = read_stream(spark, tables_dir, "deliveries", DELIVERY_SCHEMA)
    counts = monitors.delivery_monitor_counts(stream)
    run_available(counts, monitors.replace_table_batch(f"{base}/counts"), f"{base}/checkpoint",
                  output_mode="complete")
    return spark.read.parquet(f"{base}/counts")


def stream_bar_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _stream_dir(spark, "bar_arrivals", tables_dir)
    stream = read_stream(spark, tables_dir, "vendor_bars", VENDOR_BAR_SCHEMA)
    run_available(stream, monitors.arrivals_batch(f"{base}/partial"), f"{base}/checkpoint")
    return monitors.arrivals_result(
        read_or_empty(spark, f"{base}/partial", monitors.PARTIAL_ARRIVALS))


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests CSV files as they land; accepted bars are returned, rejected
    lines are written beside them."""
    base = _stream_dir(spark, "csv_ingest", tables_dir)
    stream = read_stream(spark, tables_dir, "csv_lines", CSV_LINE_SCHEMA)
    run_available(stream, csv_ingest.csv_ingest_batch(
        f"{base}/accepted", f"{base}/rejected", f"{base}/files"), f"{base}/checkpoint")
    accepted = read_or_empty(
        spark, f"{base}/accepted",
        "file_name string, line_no int, date date, ticker string, open double, high double, "
        "low double, close double, volume long, batch_id long")
    return accepted.drop("batch_id")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _stream_dir(spark, "quarantine", tables_dir)
    stream = read_stream(spark, tables_dir, "vendor_bars", VENDOR_BAR_SCHEMA)
    handle = stream_bars.quarantine_batch(
        tables.deliveries(spark, tables_dir), f"{base}/accepted", f"{base}/quarantined",
        f"{base}/seen")
    run_available(stream, handle, f"{base}/checkpoint")
    return read_or_empty(spark, f"{base}/quarantined", stream_bars.QUARANTINE_SCHEMA).drop("batch_id")


def stream_features(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Keeps the feature table current while vendor bars stream in; the
    instant ``as_of`` fixes the collection window."""
    base = _stream_dir(spark, "features", tables_dir + "|" + str(as_of))
    # Rows landing after the instant are not yet known at it.
    stream = latest_ops.landed_by(read_stream(spark, tables_dir, "vendor_bars", VENDOR_BAR_SCHEMA), as_of)
    handle = stream_bars.features_batch(f"{base}/store", f"{base}/features",
                                        tables.watchlist(spark, tables_dir), as_of)
    run_available(stream, handle, f"{base}/checkpoint")
    return stream_bars.read_features(spark, f"{base}/features").select(*FEATURE_COLUMNS)


def stream_indicators(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the nine indicators current from state: a bar in date order costs one
    row of work, a late one a recomputation of its ticker."""
    base = _stream_dir(spark, "indicators", tables_dir + "|" + str(as_of))
    stream = read_stream(spark, tables_dir, "vendor_bars", VENDOR_BAR_SCHEMA, max_files_per_trigger)
    changes = indicators.indicator_changes(stream, tables.watchlist(spark, tables_dir), as_of)
    with kept_in_rocksdb(spark):
        run_available(changes, indicators.changes_batch(f"{base}/changes"), f"{base}/checkpoint", output_mode="update")
    return indicators.current_indicators(spark, f"{base}/changes")
