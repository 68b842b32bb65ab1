"""Streams over landed files split into several micro-batches, with restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from barwise import jobs
from barwise.operators.quality import quarantine_bars
from barwise.plans.store import read_store
from barwise.schema import CSV_LINE_SCHEMA, VENDOR_BAR_SCHEMA
from barwise.sources import tables
from barwise.sources.csv_lines import csv_rejects, parse_csv_files
from barwise.streaming import bars as stream_bars
from barwise.streaming import csv_ingest
from barwise.streaming.runner import read_or_empty, read_stream, run_available


def split_into_files(df, folder: str, parts: int, order: str) -> None:
    """Write ``df`` as ``parts`` files, in the order of ``order`` buckets,
    so that a file stream with one file per trigger sees several batches."""
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    for i in range(parts):
        (bucketed.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(folder))


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_bars_over_batches_with_restart(spark, small_dir, scratch_dir):
    bars = tables.vendor_bars(spark, small_dir)
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(landing, "vendor_bars.parquet")
    first, rest = bars.where(F.col("delivery_id") % 2 == 0), bars.where(F.col("delivery_id") % 2 == 1)
    split_into_files(first, table, 3, "symbol")
    store = os.path.join(scratch_dir, "store")
    check = os.path.join(scratch_dir, "ck")
    stream = read_stream(spark, landing, "vendor_bars", VENDOR_BAR_SCHEMA, max_files_per_trigger=1)
    run_available(stream, stream_bars.latest_bars_batch(store), check)
    # New files land, including late deliveries; the query restarts from its checkpoint.
    split_into_files(rest, table, 3, "trade_date")
    stream = read_stream(spark, landing, "vendor_bars", VENDOR_BAR_SCHEMA, max_files_per_trigger=1)
    run_available(stream, stream_bars.latest_bars_batch(store), check)
    got = read_store(spark, store)
    assert same_rows(got, jobs.latest_store(spark, small_dir, None))


def test_quarantine_stream_matches_batch(spark, small_dir, scratch_dir):
    bars = tables.vendor_bars(spark, small_dir)
    deliveries = tables.deliveries(spark, small_dir)
    landing = os.path.join(scratch_dir, "landing")
    # Copies of some rows arrive again in a later file.
    again = bars.where(F.col("seq_in_delivery") % 5 == 0)
    split_into_files(bars, os.path.join(landing, "vendor_bars.parquet"), 3, "symbol")
    again.coalesce(1).write.mode("append").parquet(os.path.join(landing, "vendor_bars.parquet"))
    base = os.path.join(scratch_dir, "q")
    stream = read_stream(spark, landing, "vendor_bars", VENDOR_BAR_SCHEMA, max_files_per_trigger=1)
    run_available(stream, stream_bars.quarantine_batch(
        deliveries, f"{base}/accepted", f"{base}/quarantined", f"{base}/seen"), f"{base}/ck")
    got_q = spark.read.parquet(f"{base}/quarantined").drop("batch_id")
    got_a = spark.read.parquet(f"{base}/accepted").drop("batch_id")
    acc, quar = quarantine_bars(bars.unionByName(again), deliveries)
    assert same_rows(got_q, quar)
    assert same_rows(got_a, acc)
    assert got_q.count() + got_a.count() == bars.count() + again.count()


def test_csv_ingest_once_per_file(spark, small_dir, scratch_dir):
    lines = tables.csv_lines(spark, small_dir)
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(landing, "csv_lines.parquet")
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    for name in names:
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(table)
    # The first file lands a second time under the same name.
    lines.where(F.col("file_name") == names[0]).coalesce(1).write.mode("append").parquet(table)
    base = os.path.join(scratch_dir, "c")
    stream = read_stream(spark, landing, "csv_lines", CSV_LINE_SCHEMA, max_files_per_trigger=1)
    run_available(stream, csv_ingest.csv_ingest_batch(
        f"{base}/accepted", f"{base}/rejected", f"{base}/files"), f"{base}/ck")
    got = spark.read.parquet(f"{base}/accepted").drop("batch_id")
    rej = read_or_empty(spark, f"{base}/rejected",
                        "file_name string, line_no int, reason string, line string, batch_id long")
    rej = rej.drop("batch_id")
    assert same_rows(got, parse_csv_files(lines))
    assert same_rows(rej, csv_rejects(lines))


def test_stream_features_equal_batch(spark, small_dir):
    got = jobs.stream_features(spark, small_dir)
    assert same_rows(got, jobs.transform_features(spark, small_dir))


def test_monitors_rerun_without_double_counting(spark, small_dir):
    first = jobs.stream_bar_arrivals(spark, small_dir).collect()
    again = jobs.stream_bar_arrivals(spark, small_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert sum(r["rows"] for r in first) == tables.vendor_bars(spark, small_dir).count()
    m1 = jobs.stream_delivery_monitor(spark, small_dir).collect()
    m2 = jobs.stream_delivery_monitor(spark, small_dir).collect()
    assert sorted(map(tuple, m1)) == sorted(map(tuple, m2))
    assert sum(r["requests"] for r in m1) == tables.deliveries(spark, small_dir).count()


def test_another_row_with_the_same_ids_is_no_copy(spark, small_dir, scratch_dir):
    # The second batch restates one row under the ids of the first.
    row = tables.vendor_bars(spark, small_dir).where("close > 1 and open > 1").limit(1)
    row = spark.createDataFrame(row.collect(), VENDOR_BAR_SCHEMA)
    handle = stream_bars.quarantine_batch(tables.deliveries(spark, small_dir), *[f"{scratch_dir}/{n}" for n in ("a", "q", "seen")])
    handle(row, 0)
    handle(row.withColumn("volume", F.lit(12345).cast("long")).union(row), 1)
    found = spark.read.parquet(f"{scratch_dir}/q").where("batch_id = 1")
    assert [r["reason"] for r in found.collect()] == ["exact_copy"]
    assert spark.read.parquet(f"{scratch_dir}/a").where("batch_id = 1 and volume = 12345").count() == 1


def test_a_batch_is_judged_once_for_all_its_tables(spark, small_dir, scratch_dir, monkeypatch):
    plans, write = [], stream_bars.write_batch_partition

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(stream_bars, "write_batch_partition", noted)
    handle = stream_bars.quarantine_batch(tables.deliveries(spark, small_dir), *[f"{scratch_dir}/{n}" for n in ("a", "q", "seen")])
    handle(tables.vendor_bars(spark, small_dir), 0)
    assert len(plans) == 3
    for plan in plans:
        after_judging = plan[:plan.index("InMemoryRelation")]
        assert "Aggregate" not in after_judging and "Join" not in after_judging


def test_odd_rows_are_judged_in_every_batch(spark, scratch_dir):
    # One made-up delivery is listed twice; one bar has no delivery, one no prices.
    deliveries = spark.sql("SELECT 1L delivery_id, DATE'2026-01-01' range_start, DATE'2027-01-01' range_end FROM range(2)")
    given = {"symbol": "AB", "trade_date": "2026-12-10", "seq_in_delivery": "1", "received_at": "2026-12-11 10:00:00", "volume": "5"}
    full = {**given, "delivery_id": "1", **dict.fromkeys(("open", "high", "low", "close"), "2")}
    bare = {**given, "delivery_id": "1", "seq_in_delivery": "2"}
    lost = {**full, "delivery_id": None}
    batch = spark.createDataFrame([tuple(row.get(f.name) for f in VENDOR_BAR_SCHEMA) for row in (full, full, bare, lost)],
                                  ", ".join(f"{f.name} string" for f in VENDOR_BAR_SCHEMA))
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in VENDOR_BAR_SCHEMA])
    handle = stream_bars.quarantine_batch(deliveries, *[f"{scratch_dir}/{n}" for n in ("a", "q", "seen")])
    for batch_id, accepted, reasons in (
            (0, 2, ["exact_copy"] * 2 + ["null_price"] * 2 + ["unknown_delivery"]),
            (1, 0, ["exact_copy"] * 3 + ["unknown_delivery"])):
        handle(batch, batch_id)
        found = spark.read.parquet(f"{scratch_dir}/q").where(F.col("batch_id") == batch_id)
        assert sorted(r["reason"] for r in found.collect()) == reasons
        assert spark.read.parquet(f"{scratch_dir}/a").where(F.col("batch_id") == batch_id).count() == accepted
