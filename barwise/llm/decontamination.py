"""Benchmark decontamination: documents that contain passages of test items.

Every run of ``n`` words of a test item is a window; an item with fewer words
is one window. The windows' hashes go to every task as one lookup table, the
tasks slide over all words of all documents, and each hit is confirmed on the
words themselves. The table is sent out only up to ``max_broadcast`` windows; a
larger benchmark is matched by a join on the window hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.text_scan import ALNUM, Block, Words, blocks, inner_windows, per_document, windows, words
from barwise.sources.tables import read_table

_FOUND = "array<struct<at:int,length:int,item:string>>"
_FOUND_TYPE = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("item", pa.string())]))


def _phrase(block: Block, found: Words, at: int, length: int) -> bytes:
    """The words from place ``at`` on, lower-cased, joined by spaces."""
    return b" ".join(block.data[a:b].tobytes() for a, b in
                     zip(found.start[at:at + length], found.end[at:at + length])).lower()


def item_windows(items: DataFrame, n: int) -> DataFrame:
    """Distinct windows of the items: item, length, hash and phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found, rows = words(block, ALNUM), []
                for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
                    length = min(n, int(b - a))
                    if length:
                        hashes = windows(found.hash[a:b], length).view(np.int64)
                        rows += [(block.first + i, length, int(h), _phrase(block, found, a + k, length))
                                 for k, h in enumerate(hashes)]
                owner, lengths, hashes, phrases = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(owner, pa.int64())), pa.array(lengths, pa.int32()),
                     pa.array(hashes, pa.int64()), pa.array(phrases, pa.binary())],
                    names=["item", "length", "hash", "phrase"])

    ids = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    return (items.select(ids.alias("item"), F.col("text"))
            .mapInArrow(run, "item string, length int, hash long, phrase binary").distinct())


def _scan_with_table(docs: DataFrame, table: DataFrame, rest: list[str]) -> DataFrame:
    """Look up every window of the documents in a table held by each task."""
    rows = table.collect()
    known: dict[bytes, list[str]] = {}
    for row in rows:
        known.setdefault(bytes(row["phrase"]), []).append(row["item"])
    by_length = {}
    for length in sorted({row["length"] for row in rows}):
        hashes = np.unique(np.array([r["hash"] for r in rows if r["length"] == length], np.int64).view(np.uint64))
        # A bitmap over the low bits turns away nearly all windows at once.
        bits = max(16, int(len(hashes) * 64).bit_length())
        maybe = np.zeros(1 << bits, bool)
        maybe[(hashes & np.uint64((1 << bits) - 1)).astype(np.int64)] = True
        by_length[length] = (hashes, maybe, np.uint64((1 << bits) - 1))
    shared = docs.sparkSession.sparkContext.broadcast((known, by_length))

    def scan(block: Block) -> dict[str, object]:
        known, by_length = shared.value
        found = words(block, ALNUM)
        hits: list[list[dict]] = [[] for _ in range(len(block))]
        for length, (hashes, maybe, mask) in by_length.items():
            own = windows(found.hash, length)
            at = np.flatnonzero(maybe[(own & mask).astype(np.int64)] & inner_windows(found, length))
            for k in at[np.isin(own[at], hashes)]:
                doc = int(np.searchsorted(found.first, k, side="right")) - 1
                for item in known.get(_phrase(block, found, k, length), ()):
                    hits[doc].append({"at": int(k - found.first[doc]), "length": length, "item": item})
        return {"n_words": np.diff(found.first), "found": pa.array(hits, _FOUND_TYPE)}

    return per_document(docs, scan, f"n_words long, found {_FOUND}", keep=tuple(rest))


def _scan_with_join(docs: DataFrame, table: DataFrame, rest: list[str]) -> DataFrame:
    """Match the windows by a join, for a benchmark of any size."""
    lengths = [row[0] for row in table.select("length").distinct().collect()]

    def scan(block: Block) -> dict[str, object]:
        found = words(block, ALNUM)
        own = [[] for _ in range(len(block))]
        for length in lengths:
            hashes, inner = windows(found.hash, length).view(np.int64), inner_windows(found, length)
            for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
                own[i] += [{"at": int(k - a), "length": length, "hash": int(hashes[k]),
                            "phrase": _phrase(block, found, k, length)}
                           for k in range(a, min(b, len(hashes))) if inner[k] and k + length <= b]
        kind = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("hash", pa.int64()), ("phrase", pa.binary())]))
        return {"n_words": np.diff(found.first), "own": pa.array(own, kind)}

    cut = per_document(docs, scan, "n_words long, own array<struct<at:int,length:int,hash:bigint,phrase:binary>>",
                       keep=tuple(rest))
    # Rows that agree in everything share their hits, so a hash can name them.
    row = F.struct(F.xxhash64(*rest, "own"), F.hash(*rest, "own"))
    cut = cut.withColumn("row", row)
    hits = (cut.select("row", F.explode("own").alias("w")).select("row", "w.*").distinct()
            .join(table, ["hash", "length", "phrase"]).groupBy("row")
            .agg(F.collect_list(F.struct("at", "length", "item")).alias("found")))
    return cut.join(hits, "row", "left").select(
        *rest, "n_words", F.coalesce("found", F.array().cast(_FOUND)).alias("found"))


def benchmark_hits(docs: DataFrame, items: DataFrame, n: int = 10, max_broadcast: int = 1_000_000,
                   with_text: bool = False) -> DataFrame:
    """The columns of ``docs``, ``text`` only if asked for, with ``n_words`` and ``found``: the
    place (in words), length and item of every window that occurs.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A null or empty text has no words and no hits; an item without
    words has no windows. An item without an id counts as the item ''.
    """
    table = item_windows(items, n)
    few = table.limit(max_broadcast + 1).count() <= max_broadcast
    rest = [c for c in docs.columns if with_text or c != "text"]
    return (_scan_with_table if few else _scan_with_join)(docs, table, rest)


def remove_contaminated(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The documents in which no window of the items occurs, unchanged."""
    held = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "text")
    clean = benchmark_hits(held, items, n, with_text=True).where(F.size("found") == 0)
    return clean.select("document.*", "text").select(docs.columns)


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words lie in passages of the benchmark, and of
    how many of its items; windows have 10 words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    places = F.flatten(F.transform("found", lambda w: F.sequence(w["at"], w["at"] + w["length"] - 1)))
    return hits.select(
        "doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("found.item")).alias("items"),
    ).select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
             F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
