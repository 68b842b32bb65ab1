"""Passages that occur more than once in a corpus, found with suffix arrays.

A suffix array of a whole corpus fits no machine, and most of a corpus does not
repeat. So the text is first cut down to where repeats can be:

1. Every 200-byte string names one of its 50-byte pieces, its anchor: the one
   with the smallest hash. Equal strings have equal anchors.
2. An anchor that occurs once has no repeats. For the others, the text that
   their strings cover is cut out as a segment.
3. Segments of one anchor meet in one task, equal ones counted and folded. A
   suffix array over them shows which 200-byte strings occur again.

An anchor with very many different segments never meets in one task: its
strings are counted one by one by their digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.bit_table import mark
from barwise.llm.staging import Staging
from barwise.llm.suffix_array import repeated_starts
from barwise.llm.text_scan import Block, per_document
from barwise.sources.tables import read_table

LENGTH = 200
ANCHOR = 50
#: Different segments of one anchor that may meet in a task (under 350 bytes each).
MAX_SEGMENTS = 30_000
SORT_BYTES = 400_000


def find_anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each anchor in a block, and where the first and the last of
    the strings that name it begin."""
    size = len(block.data) - ANCHOR + 1
    if size < LENGTH - ANCHOR + 1:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(size)
    hashes = block.prefix_hash()(at, at + ANCHOR)
    # The place in the low bits makes the first of equal pieces the smallest.
    bits = np.uint64(int(size).bit_length())
    least = (hashes >> bits << bits) | at.astype(np.uint64)
    width, need = 1, LENGTH - ANCHOR + 1
    while 2 * width <= need:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (need - width)], least[need - width:])
    # Strings that begin in one document and end in the next are none.
    begin = np.arange(len(least))
    begin = begin[begin + LENGTH <= block.offsets[np.searchsorted(block.offsets, begin, side="right")]]
    least = least[begin]
    change = np.flatnonzero(least[1:] != least[:-1])
    last = np.append(change, len(least) - 1) if len(least) else change
    places = (least[last] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.concatenate(([0], change + 1)) if len(least) else change
    return hashes[places].view(np.int64), begin[first], begin[last]


def _anchors(block: Block) -> dict[str, object]:
    hashes, begin, last = find_anchors(block)
    first = np.searchsorted(begin, block.offsets)
    base = np.repeat(block.offsets[:-1], np.diff(first))
    pairs = pa.StructArray.from_arrays(
        [pa.array(hashes), pa.array((begin - base).astype(np.int32)), pa.array((last - base + LENGTH).astype(np.int32))],
        ["anchor", "start", "stop"])
    return {"n_bytes": np.diff(block.offsets), "anchors": pa.ListArray.from_arrays(first.astype(np.int32), pairs)}


def _segments(block: Block, anchors: pa.Array) -> dict[str, object]:
    """The text that the strings naming each anchor cover."""
    out = []
    for i, own in enumerate(anchors.to_pylist()):
        text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes()
        out.append([{"anchor": a["anchor"], "start": a["start"], "segment": text[a["start"]:a["stop"]]} for a in own])
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int32()), ("segment", pa.binary())]))
    return {"segments": pa.array(out, kind)}


def _ranges(starts: np.ndarray) -> list[dict[str, int]]:
    """What strings with these (sorted) starts cover, as ranges."""
    if not len(starts):
        return []
    cut = np.flatnonzero(starts[1:] > starts[:-1] + LENGTH)
    return [{"a": int(a), "b": int(b) + LENGTH} for a, b in
            zip(starts[np.concatenate(([0], cut + 1))], starts[np.concatenate((cut, [len(starts) - 1]))])]


_RANGES = "array<struct<a:int,b:int>>"
_RANGES_TYPE = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))


def _sorted_repeats(segments: list[bytes], counts: list[int]) -> list[list[dict[str, int]]]:
    """What repeats within each of these different segments."""
    sizes = np.array([len(s) for s in segments])
    # UTF-8 has no byte 255, so all bytes can move up by one to free the zero.
    text = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8) + np.uint8(1)
    begin = np.concatenate(([0], np.cumsum(sizes + 1)))
    starts = np.zeros(len(text), bool)
    for a, size in zip(begin, sizes):
        starts[a:a + max(0, size - LENGTH + 1)] = True
    found = np.flatnonzero(repeated_starts(text, starts, LENGTH))
    first = np.searchsorted(found, begin)
    return [[{"a": 0, "b": int(size)}] if count > 1 and size >= LENGTH else _ranges(found[i:j] - a)
            for a, size, count, i, j in zip(begin, sizes, counts, first[:-1], first[1:])]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of segments that come ordered by anchor."""

    def emit(rows: list[tuple]) -> pa.RecordBatch:
        anchors, names, segments, counts = zip(*rows)
        alone = [(i == 0 or anchors[i - 1] != a) and (i + 1 == len(rows) or anchors[i + 1] != a) for i, a in enumerate(anchors)]
        met = [i for i, single in enumerate(alone) if not single]
        # A segment that has its anchor to itself repeats if it was folded.
        ranges = [[{"a": 0, "b": len(s)}] if n > 1 and len(s) >= LENGTH else [] for s, n in zip(segments, counts)]
        if met:
            for i, own in zip(met, _sorted_repeats([segments[i] for i in met], [counts[i] for i in met])):
                ranges[i] = own
        return pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(names, pa.int64()),
                                           pa.array(ranges, _RANGES_TYPE)], names=["anchor", "name", "ranges"])

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "name", "segment", "n"))):
            if held > SORT_BYTES and row[0] != rows[-1][0]:
                yield emit(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[2])
    if rows:
        yield emit(rows)


def _counted_repeats(segments: DataFrame) -> DataFrame:
    """The same result for anchors with too many segments: strings are counted by digest."""

    def strings(block: Block) -> dict[str, object]:
        out = []
        for a, b in zip(block.offsets[:-1], block.offsets[1:]):
            at = np.arange(a, max(a, b - LENGTH + 1))
            halves = [block.prefix_hash()(at + k, at + k + LENGTH // 2).view(np.int64) for k in (0, LENGTH // 2)]
            out.append([{"x": int(x), "y": int(y)} for x, y in zip(*halves)])
        return {"strings": pa.array(out, pa.list_(pa.struct([("x", pa.int64()), ("y", pa.int64())])))}

    each = per_document(segments, strings, "strings array<struct<x:bigint,y:bigint>>", "segment", ("anchor", "name", "n"))
    each = each.select("anchor", "name", "n", F.posexplode("strings").alias("at", "s"))
    again = each.groupBy("anchor", "s").agg(F.sum("n").alias("times")).where("times > 1").select("anchor", "s")
    return (each.join(again, ["anchor", "s"]).groupBy("anchor", "name")
            .agg(F.collect_list(F.struct(F.col("at").alias("a"), (F.col("at") + LENGTH).alias("b"))).alias("ranges")))


def repeated_ranges(docs: DataFrame, staging: Staging, max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """``(key, ranges)``: byte ranges that repeat in the texts with this digest.

    ``docs`` has doc_id, text and key, the text's digest. Texts that occur more
    than once repeat as a whole, and one of them stands for all.
    """
    signed = staging.write(per_document(docs, _anchors, "n_bytes long, anchors array<struct<anchor:bigint,start:int,stop:int>>",
                                        keep=("doc_id", "key")).where(F.col("n_bytes") >= LENGTH), "anchors")
    texts = signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                      F.first("n_bytes").alias("n_bytes"), F.first("anchors").alias("anchors"))
    each = texts.select("key", "doc_id", F.explode("anchors").alias("x")).select("key", "doc_id", "x.*")
    again = each.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    wanted = staging.write(each.join(again, "anchor").groupBy("key", "doc_id")
                           .agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("anchors")), "wanted")
    # Only texts that may have wanted anchors move.
    source = mark(docs, "key", wanted.select("key"), "wanted").where("wanted").alias("d").join(wanted.alias("w"), (F.col("d.key") == F.col("w.key")) & F.col("d.doc_id").eqNullSafe(
        F.col("w.doc_id"))).select("d.key", "d.text", "w.anchors")
    cut = per_document(source, _segments, "segments array<struct<anchor:bigint,start:int,segment:binary>>",
                       keep=("key",), given=("anchors",))
    cut = staging.write(cut.select("key", F.explode("segments").alias("x")).select(
        "key", "x.*", F.xxhash64("x.segment").alias("name")), "segments")
    folded = staging.write(cut.groupBy("anchor", "name", "segment").agg(F.count("*").alias("n")), "folded")
    crowded = folded.groupBy("anchor").agg(F.count("*").alias("size")).where(F.col("size") > max_segments).select("anchor")
    crowded = staging.write(crowded, "crowded")
    few = folded if crowded.isEmpty() else folded.join(crowded, "anchor", "left_anti")
    found = (few.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_repeats, f"anchor long, name long, ranges {_RANGES}"))
    if few is not folded:
        found = found.unionByName(_counted_repeats(folded.join(crowded, "anchor")))
    found = found.where(F.size("ranges") > 0)
    spans = (cut.select("key", "start", "anchor", "name").join(found, ["anchor", "name"])
             .select("key", F.explode("ranges").alias("r"), "start")
             .select("key", F.struct((F.col("r.a") + F.col("start")).alias("a"), (F.col("r.b") + F.col("start")).alias("b")).alias("r")))
    whole = texts.where("copies > 1").select(
        "key", F.struct(F.lit(0).alias("a"), F.col("n_bytes").cast("int").alias("b")).alias("r"))
    out = staging.write(spans.unionByName(whole).groupBy("key").agg(F.collect_set("r").alias("ranges")), "ranges")
    staging.drop("anchors", "wanted", "segments", "folded", "crowded")
    return out


def _without(block: Block, ranges: pa.Array, whole_characters: bool = False) -> dict[str, object]:
    """Each text without its ranges, and what was removed."""
    kept, removed, spans = [], [], []
    for i, own in enumerate(ranges.to_pylist()):
        text = block.data[block.offsets[i]:block.offsets[i + 1]]
        gone = np.zeros(len(text) + 2, bool)
        for r in own or ():
            gone[r["a"] + 1:r["b"] + 1] = True
        if whole_characters and own:
            character = np.cumsum((text & 0xC0) != 0x80)
            gone[1:-1] = (np.bincount(character, gone[1:-1]) > 0)[character]
        kept.append(text[~gone[1:-1]].tobytes())
        removed.append(len(text) - len(kept[-1]))
        spans.append(int((gone[1:] & ~gone[:-1]).sum()))
    return {"n_bytes": np.diff(block.offsets), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "remaining": pa.array(kept, pa.binary())}


def remove_repeats(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), whole_characters: bool = False) -> DataFrame:
    """The columns in ``keep`` with n_bytes, n_removed, n_spans and remaining:
    the text's UTF-8 bytes without those that lie in a 200-byte string that
    begins anywhere else as well, in the same document or another.

    With ``whole_characters``, a character that such a string cuts in two goes
    with it. All occurrences go, the first one too. Null texts count as empty; texts
    under 200 bytes stay whole. Repeated rows are copies of each other, also
    when they share an id.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_key", F.md5("text"))
    staging = Staging(docs.sparkSession, "repeated-text")
    ranges = repeated_ranges(docs.select("doc_id", "text", F.col("_key").alias("key")), staging)
    marked = mark(docs, "_key", ranges.select("key"), "_repeats")
    ranges = ranges.select(F.col("key").alias("_key"), F.col("ranges").alias("_ranges"))
    joined = (marked.where("_repeats").join(ranges, "_key", "left")
              .unionByName(marked.where("not _repeats"), allowMissingColumns=True))
    return per_document(joined, partial(_without, whole_characters=whole_characters), "n_bytes long, n_removed long, n_spans long, "
                        "remaining binary", keep=keep, given=("_ranges",))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages. ``n_chars``, where present, is
    counted anew."""
    rest = [c for c in docs.columns if c != "text"]
    held = docs.select("doc_id", "text", F.struct(*rest).alias("document"))
    cut = remove_repeats(held, keep=("document",), whole_characters=True)
    out = cut.select("document.*", F.col("remaining").cast("string").alias("text"))
    if "n_chars" in rest:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeats, and a digest of the rest."""
    out = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))
