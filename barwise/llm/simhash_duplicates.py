"""Near-duplicate documents by SimHash fingerprints.

Each bit of a document's fingerprint is the majority of that bit over the hashes
of its word shingles, so similar texts differ in few bits. Documents whose
fingerprints differ in at most two bits are linked; a group is what links connect.

Six segments make up a fingerprint. Two fingerprints that differ in two bits
agree on at least four segments, so each fingerprint is dealt once for every
choice of two segments to ignore, into the bucket of those that agree on the
rest. A bucket leaves at most 22 bits open and thereby holds at most four million
distinct fingerprints, however large a group of near copies is. Within a bucket a
tree in Gray order finds the links, and only enough of them to connect its groups
leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.components import components
from barwise.llm.gray_index import GrayIndex, join_sets
from barwise.llm.staging import Staging
from barwise.llm.text_scan import NON_WHITE, Block, per_document
from barwise.session import compute_partitions
from barwise.sources.tables import read_table

SHINGLE = 3
SEED = 42
MAX_DIFFERING = 2
#: First bits of the six segments, and the end.
SEGMENTS = (0, 11, 22, 33, 44, 54, 64)
#: Fingerprints are searched in chunks of about this many, whole buckets each.
CHUNK = 1 << 18
#: Shingles whose bits are counted at once.
COUNTED = 1 << 15


def _fixed_bits() -> list[int]:
    """For each choice of two segments to ignore, a mask of the others."""
    segments = [(1 << b) - (1 << a) for a, b in zip(SEGMENTS[:-1], SEGMENTS[1:])]
    return [sum(segments) - x - y for x, y in combinations(segments, MAX_DIFFERING)]


def shingle_hashes(block: Block, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle (words with one space between them, A-Z in lower
    case) of each document, and where each document's hashes start."""
    start, end = block.runs(NON_WHITE)
    sizes = end - start
    lower = block.data + ((block.data >= 0x41) & (block.data <= 0x5A)) * np.uint8(32)
    spaced = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(word)) + word
    spaced[place] = lower[place - word + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)]
    text = spaced.tobytes()
    first = np.searchsorted(start, block.offsets)
    n = np.diff(first)
    made = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    starts = np.concatenate(([0], np.cumsum(made)))
    owner = np.repeat(np.arange(len(block)), made)
    opening = first[owner] + np.arange(starts[-1]) - starts[owner]
    closing = np.minimum(opening + size, first[owner + 1]) - 1
    begins = np.cumsum(sizes + 1) - sizes - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in
                          zip(begins[opening].tolist(), (begins[closing] + sizes[closing]).tolist())),
                         np.uint64, len(owner))
    return hashes, starts


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per document, the bits that are set in over half of its hashes."""
    counts = np.zeros((len(starts) - 1, 64), np.int64)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for a in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[a:a + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owner[a:a + COUNTED]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        counts[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    set_bits = 2 * counts > np.diff(starts)[:, None]
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of each whole text, as a signed long."""
    return per_document(docs, lambda block: {"bits": majority_bits(*shingle_hashes(block)).view(np.int64)}, "bits long", text)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the near fingerprints of each bucket. Rows come sorted
    by bucket; a chunk ends with the last bucket that is surely complete."""
    masks = np.array(_fixed_bits(), np.uint64)

    def connect(choice: np.ndarray, bits: np.ndarray, node: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        index = GrayIndex(bits, bucket)
        node, root = node[index.order], np.arange(len(node))
        for a, b in index.near(MAX_DIFFERING):
            join_sets(root, a, b)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], names=["x", "y"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        held.append((batch.column("choice").to_numpy(), batch.column("bits").to_numpy().view(np.uint64),
                     batch.column("node").to_numpy()))
        if sum(len(part[0]) for part in held) >= CHUNK:
            choice, bits, node = (np.concatenate(column) for column in zip(*held))
            bucket = _bucket_numbers(choice, bits & masks[choice])
            whole = int(np.searchsorted(bucket, bucket[-1]))
            if whole:
                yield connect(choice[:whole], bits[:whole], node[:whole], bucket[:whole])
            held = [(choice[whole:], bits[whole:], node[whole:])]
    if held and sum(len(part[0]) for part in held):
        choice, bits, node = (np.concatenate(column) for column in zip(*held))
        yield connect(choice, bits, node, _bucket_numbers(choice, bits & masks[choice]))


def _bucket_numbers(choice: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate(([False], (choice[1:] != choice[:-1]) | (fixed[1:] != fixed[:-1]))))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def simhash_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest id that links lead to, its own included.

    Words are runs of anything but white space. A text with fewer words than a
    shingle is one shingle; a null, empty or blank text has the fingerprint zero
    and is linked like any other. Rows that repeat an id count as one document,
    linked through any of their texts. Rows without an id join the group of
    their fingerprint if a row with an id has the same one, else have none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    staging = Staging(docs.sparkSession, "simhash")
    signed = staging.write(fingerprints(docs), "fingerprints")
    distinct = staging.write(signed.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct")
    fixed = F.array(*[F.col("bits").bitwiseAND(_signed(mask)) for mask in _fixed_bits()])
    dealt = (distinct.select("bits", "node", F.posexplode(fixed).alias("choice", "fixed"))
             .repartition(compute_partitions(docs.sparkSession), "choice", "fixed")
             .sortWithinPartitions("choice", "fixed").select("choice", "bits", "node"))
    # Rows that share an id are one document, whichever of its texts stands first.
    shared = signed.groupBy("doc_id").agg(F.min("bits").alias("a"), F.max("bits").alias("b")).where("a != b and doc_id is not null")
    repeated = (signed.join(shared.select("doc_id"), "doc_id", "left_semi").join(distinct, "bits")
                .select(F.col("doc_id").alias("x"), F.col("node").alias("y")))
    roots = components(dealt.mapInArrow(_links, "x long, y long").union(repeated), staging)
    groups = distinct.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return signed.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
