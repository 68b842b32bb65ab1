"""Physical plans and sinks: one exchange for the indicators, pushed scan
filters, replace-not-append writes, restartable runs."""

from __future__ import annotations

import datetime as dt
import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from barwise import jobs, session
from barwise.operators.clean import drop_incomplete
from barwise.operators.features import add_features
from barwise.plans import runs, store
from barwise.plans.store import build_store, merge_batch, newest_in_buckets, read_store, upsert
from barwise.plans.versions import Release, VersionedTables
from barwise.schema import FEATURE_SCHEMA
from barwise.sources import tables
from barwise.streaming import runner


def plan_text(df, mode: str = "formatted") -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def test_features_on_stored_bars_use_one_exchange(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    jobs.collected(spark, small_dir).write.parquet(path)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(add_features(drop_incomplete(spark.read.parquet(path))), "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 1
    assert plan.count("Window [") >= 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_collection_pushes_filters_into_the_scan(spark, small_dir):
    plan = plan_text(jobs.collected(spark, small_dir))
    assert "PushedFilters" in plan
    assert "LessThanOrEqual(received_at" in plan
    assert "GreaterThanOrEqual(trade_date" in plan
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_stacked_bars_are_collected_once(spark, small_dir):
    plan = plan_text(jobs.dedup_bars(spark, small_dir))
    assert plan.count("vendor_bars.parquet") == 1


def test_forecast_fit_keeps_its_partitions(spark, small_dir, scratch_dir):
    # The fit is CPU-bound: its input exchange has an explicit partition
    # count (adaptive execution does not merge those) and the grouping reuses
    # it instead of adding a second exchange.
    from barwise.operators.forecast import fit_models
    path = os.path.join(scratch_dir, "closes")
    jobs.features(spark, small_dir).select("date", "ticker", "close").write.parquet(path)
    plan = plan_text(fit_models(spark.read.parquet(path), partitions=12), "simple")
    assert plan.count("Exchange") == 1
    assert "hashpartitioning(ticker" in plan and "12), REPARTITION_BY_NUM" in plan


def test_store_merge_aggregates_once(spark, small_dir, scratch_dir):
    # Stored and batch rows meet in one newest-per-key aggregate: exchanges
    # only for the touched buckets, the bucket filter and that aggregate.
    path = os.path.join(scratch_dir, "store")
    bars = tables.vendor_bars(spark, small_dir)
    build_store(bars, path)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(merge_batch(read_store(spark, path), bars), "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") <= 3
    assert "SortAggregate" not in plan


def test_store_moves_landed_rows_once(spark, small_dir):
    # The newest bars are chosen in the tasks that write them, without an entry per key.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(newest_in_buckets(tables.vendor_bars(spark, small_dir)), "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan


def test_merges_hold_no_entry_per_key(spark, small_dir, scratch_dir):
    # Micro-batches merge by sorting, which can spill, after one exchange.
    bars = tables.vendor_bars(spark, small_dir)
    build_store(bars, scratch_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(merge_batch(read_store(spark, scratch_dir), bars), "simple")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan


def test_csv_round_trip_keeps_values(spark, small_dir):
    back = jobs.csv_roundtrip(spark, small_dir)
    orig = jobs.transform_features(spark, small_dir)
    assert back.schema == FEATURE_SCHEMA
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    again = jobs.csv_roundtrip(spark, small_dir)
    assert again.count() == orig.count()


def test_daily_run_restarts_and_replays(spark, small_dir):
    first = {r["stage"]: r["rows"] for r in jobs.daily_run(spark, small_dir).collect()}
    assert list(first) == ["collect", "features", "publish", "forecast"]
    assert first["publish"] == first["collect"] + first["features"]
    again = {r["stage"]: r["rows"] for r in jobs.daily_run(spark, small_dir).collect()}
    assert again == first


def test_stopped_run_resumes_at_first_unfinished_stage(spark, scratch_dir):
    calls = []

    def stage(name, rows, fail=False):
        def fn():
            calls.append(name)
            if fail:
                raise RuntimeError("stopped")
            return rows
        return fn

    with pytest.raises(RuntimeError):
        runs.run_stages(spark, scratch_dir, [("a", stage("a", 1)), ("b", stage("b", 2, fail=True))])
    out = runs.run_stages(spark, scratch_dir, [("a", stage("a", 1)), ("b", stage("b", 2))])
    assert calls == ["a", "b", "b"]
    assert [tuple(r) for r in out.collect()] == [("a", 1), ("b", 2)]


def test_empty_collection_writes_nothing(spark, scratch_dir):
    out = runs.run_stages(spark, scratch_dir, [("collect", lambda: None), ("features", lambda: 5)])
    assert out.count() == 0


def test_backfill_resumes_and_replaces(spark, small_dir, scratch_dir):
    wl = tables.watchlist(spark, small_dir)
    bars = tables.vendor_bars(spark, small_dir)
    path = os.path.join(scratch_dir, "snap")
    part = runs.backfill(spark, wl, bars, "2026-12-14", "2026-12-17", path)
    full = runs.backfill(spark, wl, bars, "2026-12-14", "2026-12-26", path)
    fresh = runs.backfill(spark, wl, bars, "2026-12-14", "2026-12-26",
                          os.path.join(scratch_dir, "snap2"))
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, fresh.collect()))
    assert part.select("as_of_date").distinct().count() <= 3


def test_upsert_equals_store_at_later_instant_and_is_idempotent(spark, small_dir, scratch_dir):
    bars = tables.vendor_bars(spark, small_dir)
    path = os.path.join(scratch_dir, "store")
    build_store(bars, path, "2025-06-01T00:00:00+00:00")
    upsert(spark, bars, path, "2025-06-01T00:00:00+00:00", "2026-12-31T00:00:00+00:00")
    once = read_store(spark, path)
    want = jobs.latest_store(spark, small_dir, "2026-12-31T00:00:00+00:00")
    assert once.exceptAll(want).count() == 0 and want.exceptAll(once).count() == 0
    upsert(spark, bars, path, "2025-06-01T00:00:00+00:00", "2026-12-31T00:00:00+00:00")
    assert read_store(spark, path).count() == want.count()


def test_incremental_features_equal_full_recompute(spark, small_dir):
    got = jobs.incremental_features(spark, small_dir)
    want = jobs.transform_features(spark, small_dir).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_features_collect_each_instant_once(spark, small_dir, monkeypatch):
    # Landed bars are only read to fill the two kept collections.
    plans = []
    for name in ("store_features", "update_features"):
        def noted(tables_, *frames, step=getattr(runs, name)):
            plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in frames)
            step(tables_, *frames)
        monkeypatch.setattr(runs, name, noted)
    jobs.incremental_features(spark, small_dir)
    assert len(plans) == 3
    assert all("InMemoryRelation" in plan for plan in plans)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_buckets_without_changed_tickers_stay(spark, small_dir, scratch_dir):
    stored = VersionedTables(spark, scratch_dir)
    runs.store_features(stored, jobs.features(spark, small_dir))
    before, raw = stored.newest(runs.FEATURES), jobs.collected(spark, small_dir)
    runs.update_features(stored, raw, raw)
    assert stored.newest(runs.FEATURES) == before
    gone = raw.agg(F.min("ticker")).first()[0]
    runs.update_features(stored, raw, raw.where(F.col("ticker") != gone))
    assert len(before.items() - stored.newest(runs.FEATURES).items()) == 1
    assert stored.read(runs.FEATURES, FEATURE_SCHEMA).where(F.col("ticker") == gone).count() == 0


def test_forecast_refresh_keeps_unchanged_tickers(spark, small_dir):
    out = jobs.forecast_refresh(spark, small_dir, before="2026-12-31T00:00:00+00:00")
    stored = jobs.forecast_closes(spark, small_dir)
    assert out.exceptAll(stored).count() == 0 and stored.exceptAll(out).count() == 0
    per = out.groupBy("ticker").agg(F.count_if("is_forecast").alias("f"))
    assert all(r["f"] == 30 for r in per.collect())


def test_collect_writes_per_ticker_folders_and_nothing_when_empty(spark, small_dir, scratch_dir):
    from barwise.plans.collect import run_collect
    wl, dl, vb = (tables.watchlist(spark, small_dir), tables.deliveries(spark, small_dir),
                  tables.vendor_bars(spark, small_dir))
    table, per = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "per")
    done = run_collect(spark, wl, dl, vb, "2026-12-31T00:00:00+00:00", table, per)
    assert done.rows == jobs.collected(spark, small_dir).count() > 0
    folders = {n for n in os.listdir(per) if n.startswith("symbol=")}
    tickers = {r[0] for r in done.bars.select("ticker").distinct().collect()}
    assert folders == {"symbol=" + t.replace(".SA", "").lower() for t in tickers}
    before = sorted(os.listdir(table))
    empty = run_collect(spark, wl, dl, vb, "2020-01-01T00:00:00+00:00", table, per)
    assert empty.rows == 0 and empty.bars is None
    assert sorted(os.listdir(table)) == before
    assert empty.missing.count() == wl.count()


def test_keyed_jobs_read_their_tables_in_small_pieces(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    spark.range(4000).repartition(20).write.parquet(path)
    usual = spark.read.parquet(path).rdd.getNumPartitions()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(session, "KEYED_TASK_BYTES", 1000)
    with session.small_tasks(spark):
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 20 > usual
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


@pytest.mark.parametrize("name", ["bar_store", "upsert_bar_store", "bar_price_conflicts", "symbol_coverage",
                                  "adjusted_feature_history", "backfill_snapshots", "stream_latest_bars", "stream_features"])
def test_jobs_with_a_key_per_session_run_in_small_tasks(spark, small_dir, monkeypatch, name):
    entered = []

    @contextmanager
    def noted(spark):
        entered.append(name)
        yield

    for module in (jobs, runner, runs, store):
        monkeypatch.setattr(module, "small_tasks", noted)
    getattr(jobs, name)(spark, small_dir)
    assert entered


def test_backfill_copies_bars_only_after_choosing_among_them(spark, small_dir):
    days = [dt.date(2026, 12, 14), dt.date(2026, 12, 15)]
    rows = runs.snapshot_rows(tables.watchlist(spark, small_dir), tables.vendor_bars(spark, small_dir), days)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Generate"):]


def test_backfill_writes_the_copies_where_they_are_made(spark, small_dir, scratch_dir, monkeypatch):
    # A task holds the copies of its rows, so it is dealt fewer rows.
    written, sizes, add_parts = [], [], Release.add_parts

    def noted(self, name, df, *args):
        written.append(plan_text(df, "simple"))
        sizes.append(spark.conf.get(session.SHUFFLED_BYTES))
        return add_parts(self, name, df, *args)

    monkeypatch.setattr(Release, "add_parts", noted)
    runs.backfill(spark, tables.watchlist(spark, small_dir), tables.vendor_bars(spark, small_dir), "2026-12-14", "2026-12-16", scratch_dir)
    after_copying = written[0][:written[0].index("Generate")]
    assert "Exchange" not in after_copying and "Aggregate" not in after_copying
    assert sizes == [f"{session.KEYED_TASK_BYTES // 2}b"]
