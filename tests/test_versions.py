"""Versioned tables: readers see the old or the new version, wherever a job stops."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from barwise import jobs
from barwise.plans import releases
from barwise.plans.progress import Progress
from barwise.plans.store import build_store, merge_into_store, read_store
from barwise.plans.versions import Release, VersionedTables
from barwise.sources import tables
from barwise.streaming.bars import features_batch, read_features


class Stopped(RuntimeError):
    pass


def stop_at(monkeypatch, method: str, call: int) -> None:
    """Make the given call of a step of a release fail, as if the job was ended there."""
    original, calls = getattr(Release, method), []

    def step(self, *args, **kwargs):
        calls.append(method)
        if len(calls) == call:
            raise Stopped
        return original(self, *args, **kwargs)

    monkeypatch.setattr(Release, method, step)


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def numbers(spark, *values):
    return spark.createDataFrame([(v, v % 3) for v in values], "x int, bucket int")


@pytest.mark.parametrize("method, call", [("_write", 1), ("_write", 2), ("commit", 1)])
def test_tables_switch_together(spark, scratch_dir, monkeypatch, method, call):
    both = VersionedTables(spark, scratch_dir)

    def publish(value):
        release = both.begin()
        release.add("a", numbers(spark, value))
        release.add("b", numbers(spark, value))
        release.commit()

    publish(1)
    with monkeypatch.context() as patch:
        stop_at(patch, method, call)
        with pytest.raises(Stopped):
            publish(2)
    assert rows(both.read("a")) == rows(both.read("b")) == [(1, 1)]
    publish(2)
    assert rows(both.read("a")) == rows(both.read("b")) == [(2, 2)]


def test_parts_change_alone_and_may_become_empty(spark, scratch_dir):
    table = VersionedTables(spark, scratch_dir)

    def write(df, replaced=None):
        release = table.begin()
        release.add_parts("t", df, "bucket", replaced)
        release.commit()

    schema = numbers(spark, 1).drop("bucket").schema
    write(numbers(spark, 1, 2, 3, 4))
    first = table.newest("t")
    write(numbers(spark, 10), ["1", "2"])
    assert rows(table.read("t", schema)) == [(10,), (3,)]
    assert table.newest("t")["0"] == first["0"]
    assert rows(table.read("t", schema, parts=["1"])) == [(10,)]
    write(numbers(spark).where("x > 0"), ["0", "1"])
    assert table.read("t", schema).count() == 0 and table.newest("t") == {}


def test_missing_tables(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        VersionedTables(spark, scratch_dir).read("none")
    assert VersionedTables(spark, scratch_dir).read("none", numbers(spark, 1).schema).count() == 0


@pytest.mark.parametrize("method", ["_write", "commit"])
def test_a_stopped_merge_loses_no_bar(spark, small_dir, scratch_dir, monkeypatch, method):
    bars = tables.vendor_bars(spark, small_dir)
    build_store(bars, scratch_dir, jobs.EARLIER_AS_OF)
    before = rows(read_store(spark, scratch_dir))
    with monkeypatch.context() as patch:
        stop_at(patch, method, 1)
        with pytest.raises(Stopped):
            merge_into_store(spark, bars, scratch_dir)
    assert rows(read_store(spark, scratch_dir)) == before
    merge_into_store(spark, bars, scratch_dir)
    assert rows(read_store(spark, scratch_dir)) == rows(jobs.latest_store(spark, small_dir, None))


@pytest.mark.parametrize("call", [1, 2])
def test_a_stopped_stream_batch_is_made_up_for(spark, small_dir, scratch_dir, monkeypatch, call):
    bars, watchlist = tables.vendor_bars(spark, small_dir), tables.watchlist(spark, small_dir)
    handle = features_batch(f"{scratch_dir}/store", f"{scratch_dir}/features", watchlist, jobs.AS_OF)
    handle(bars.where("delivery_id % 2 = 0"), 0)
    with monkeypatch.context() as patch:
        stop_at(patch, "commit", call)
        with pytest.raises(Stopped):
            handle(bars.where("delivery_id % 2 = 1"), 1)
    handle(bars.where("delivery_id % 2 = 1"), 1)
    found = read_features(spark, f"{scratch_dir}/features")
    wanted = jobs.features(spark, small_dir, jobs.AS_OF).select(*found.columns)
    assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0


def test_releases(spark, small_dir, scratch_dir, monkeypatch):
    first, second = jobs.EARLIER_AS_OF, jobs.AS_OF
    found = {(r["as_of"].month, r["table_name"]): r for r in jobs.table_releases(spark, small_dir).collect()}
    assert len(found) == 6 and {k[0] for k, r in found.items() if r["current"]} == {12}
    for month, as_of in ((10, first), (12, second)):
        bars, features = jobs.collected(spark, small_dir, as_of), jobs.features(spark, small_dir, as_of)
        assert found[month, "stocks_raw"]["rows"] == bars.count()
        assert found[month, "stocks_features"]["rows"] == features.count()
        assert found[month, "stocks_forecast"]["tickers"] <= features.select("ticker").distinct().count()
    released = VersionedTables(spark, scratch_dir)
    assert releases.release_run(released, jobs.collected(spark, small_dir, first), first)
    before = rows(released.read("stocks_raw"))
    assert not releases.release_run(released, jobs.collected(spark, small_dir, "2015-01-01"), "2015-01-01")
    stop_at(monkeypatch, "commit", 1)
    with pytest.raises(Stopped):
        releases.release_run(released, jobs.collected(spark, small_dir, second), second)
    assert rows(released.read("stocks_raw")) == before
    assert releases.released(released, [first, second]).where("current").count() == 3


def test_a_rerun_that_stops_goes_on_where_it_stopped(spark, scratch_dir):
    for expected, finish in [({}, "a"), ({"a": 1}, "b"), ({}, "a"), ({"a": 1}, "b"), ({}, "b")]:
        progress = Progress(spark, f"{scratch_dir}/progress", ["a", "b"])
        assert progress.finished == expected
        progress.finish(finish, rows=1)
