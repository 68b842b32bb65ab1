"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles. Signatures are split into bands;
documents that agree on a band are compared, first on sketches of their
signatures and then on their full sets, and those that are similar enough are
linked. A group is what links connect.

Documents with equal sets are folded into one first. Bands then connect documents
to areas, and no link leaves an area. An area's sets meet in one task, which
compares documents only as long as they are not yet in one group, and passes on
each document's group, never the pairs.

An area may be too large for a task. Its documents are compared in steps instead:
each band's documents with the band's smallest one; then, where a band's documents
are still in different groups, those that share one of their rarest shingles, as
similar sets must.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.bit_table import mark
from barwise.llm.components import components
from barwise.llm.gray_index import join_sets
from barwise.llm.staging import Staging
from barwise.llm.text_scan import Block, mix, per_document, windows, words
from barwise.session import compute_partitions
from barwise.sources.tables import read_table

#: 24 bands of 4 values: a pair with similarity 0.8 shares no band once in 300,000.
BANDS = 24
BAND_ROWS = 4
#: How likely a similar pair may fail the comparison of sketches.
SKETCH_MISSES = 1e-6
#: Shingles of all documents of an area that may meet in a task (8 bytes each).
AREA_SHINGLES = 1 << 23
_FRACTION = np.uint64(56)


def super_min_hash(elements: np.ndarray, owner: np.ndarray, owners: int, size: int) -> np.ndarray:
    """SuperMinHash signatures (``owners`` x ``size``) of sets of 64-bit hashes.

    Every element deals the ranks 0, 1, 2, ... to the signature's places in an
    order of its own and adds a random fraction; a place keeps the least value.
    Ranks are dealt to all elements at once, and a set stops as soon as all its
    places hold smaller ranks than the next one.
    """
    signature = np.full(owners * size, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for rank in range(size):
        random = mix(elements + np.uint64((rank + 1) * 0xA0761D6478BD642F % (1 << 64)))
        pick = (rank + (random & np.uint64(0xFFFFFFFF)) % np.uint64(size - rank)).astype(np.int64)
        value = (np.uint64(rank) << _FRACTION) | (random >> np.uint64(64 - 56))
        if rank == 0:
            place = first = pick
        else:
            rows = np.arange(len(elements))
            place = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        np.minimum.at(signature, owner * size + place, value)
        open_sets = (signature.reshape(owners, size).max(axis=1) >> _FRACTION) > rank
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner = elements[going], owner[going]
            order = order[going] if order is not None else None
            first = first[going] if rank == 0 else None
        if rank == 0:
            order = np.tile(np.arange(size, dtype=np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), first] = 0
    return signature.reshape(owners, size)


def shingle_sets(block: Block, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, and where each set starts."""
    found = words(block)
    hashes = windows(found.hash, shingle)
    sets = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= shingle:
            own = np.sort(hashes[a:b - shingle + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(windows(found.hash[a:b], b - a) if b > a else hashes[:0])
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return np.concatenate(sets), starts


def set_names(elements: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Two hashes of each set that do not depend on the order of its elements."""
    names = []
    for salt in (0x1B873593, 0xCC9E2D51):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(elements ^ np.uint64(salt)))))
        names.append(mix(total[starts[1:]] - total[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64))
    return names


def signatures(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Per document: set size, two hashes naming the set, its band keys, and a
    sketch: one byte of each value of the signature."""

    def scan(block: Block) -> dict[str, object]:
        elements, starts = shingle_sets(block, shingle)
        sizes = np.diff(starts)
        owner = np.repeat(np.arange(len(block)), sizes)
        signature = super_min_hash(elements, owner, len(block), BANDS * BAND_ROWS)
        bands = np.zeros((len(block), BANDS), np.uint64)
        for k in range(BAND_ROWS):
            bands = mix(bands + signature[:, k::BAND_ROWS])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
        names = set_names(elements, starts)
        sketch = np.ascontiguousarray(signature.astype(np.uint8)).view(f"V{signature.shape[1]}").ravel()
        return {"n_shingles": sizes, "set_a": names[0], "set_b": names[1],
                "sketch": pa.array([value.tobytes() for value in sketch], pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(len(block) + 1, dtype=np.int32) * BANDS,
                                                  pa.array(bands.ravel().view(np.int64)))}

    return per_document(docs, scan, "n_shingles long, set_a long, set_b long, sketch binary, bands array<long>", text)


def _least_agreement(percent: int) -> int:
    """The number of equal signature values that similar pairs nearly always reach."""
    size, p, tail = BANDS * BAND_ROWS, percent / 100, 0.0
    for k in range(size):
        tail += comb(size, k) * p ** k * (1 - p) ** (size - k)
        if tail > SKETCH_MISSES:
            return k
    return size


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(x, y)`` whose sketches allow for this similarity."""
    least = _least_agreement(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1)
                    for c in ("sketch_x", "sketch_y"))
            yield batch.select(["x", "y"]).filter(pa.array((x == y).sum(axis=1) >= least))

    for side in "xy":
        pairs = pairs.join(sketches.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.mapInArrow(run, "x long, y long")


def _compare(percent: int):
    """Of pairs with their sets, those whose similarity is at least ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("set_x"), batch.column("set_y")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate((a, b))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["x", "y"]).filter(pa.array(similar, pa.bool_()))

    return run


def _verified(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int, text: str) -> DataFrame:
    """The pairs ``(x, y)`` of document ids whose full shingle sets are similar."""

    def scan(block: Block) -> dict[str, object]:
        elements, starts = shingle_sets(block, shingle)
        return {"shingles": pa.array([elements[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())}

    asked = pairs.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct()
    sets = per_document(docs.join(asked, "doc_id", "left_semi"), scan, "shingles binary", text)
    for side in ("x", "y"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return pairs.mapInArrow(_compare(percent), "x long, y long").distinct()


def group_sets(elements: np.ndarray, starts: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Union-find over sets (sorted, one after the other in ``elements``): for each
    the first set of its group. Only sets of different groups are compared."""
    sizes, least = np.diff(starts), _least_agreement(percent)
    root = np.arange(len(sizes))
    for a in range(len(sizes) - 1):
        others = a + 1 + np.flatnonzero(root[a + 1:] != root[a])
        alike = np.minimum(sizes[others], sizes[a]) * 100 >= np.maximum(sizes[others], sizes[a]) * percent
        others = others[alike]
        others = others[(sketches[others] == sketches[a]).sum(axis=1) >= least]
        if not len(others):
            continue
        own = elements[starts[a]:starts[a + 1]]
        ends = np.cumsum(sizes[others])
        theirs = elements[np.arange(ends[-1]) + np.repeat(starts[others] - (ends - sizes[others]), sizes[others])]
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(found, ends - sizes[others], dtype=np.int64)
        similar = others[100 * shared >= percent * (sizes[others] + sizes[a] - shared)]
        join_sets(root, np.full(len(similar), a), similar)
    return root


def _area_groups(percent: int):
    """``(node, root)`` for the documents of each area. Rows come sorted by area
    and node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        area, held = None, []

        def grouped() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            # A document may come twice; its copies join its group.
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
            starts = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
            sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(len(sets), -1)
            root, node = group_sets(np.concatenate(sets), starts, sketches, percent), rows.column("node").to_numpy()
            joined = node != node[root]
            return pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[root[joined]])], names=["node", "root"])

        for batch in batches:
            areas = batch.column("area").to_numpy()
            first = np.flatnonzero(np.append(True, areas[1:] != areas[:-1])) if len(areas) else []
            for a, b in zip(first, [*first[1:], len(areas)]):
                if areas[a] != area and held:
                    yield grouped()
                    held = []
                area = areas[a]
                # A copy, so that a few rows do not keep their whole batch in memory.
                held.append(batch.take(pa.array(np.arange(a, b))))
        if held:
            yield grouped()

    return run


def _in_areas(areas: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(node, root)`` for documents (node, set_a, set_b, sketch, area) of areas
    that fit a task."""

    def scan(block: Block) -> dict[str, object]:
        elements, starts = shingle_sets(block, shingle)
        set_a, set_b = set_names(elements, starts)
        return {"set_a": set_a, "set_b": set_b,
                "shingles": pa.array([elements[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])], pa.binary())}

    asked = mark(docs, "doc_id", areas.select("node"), "asked").where("asked")
    sets = per_document(asked, scan, "set_a long, set_b long, shingles binary").withColumnRenamed("doc_id", "node")
    # Rows may repeat an id; the one that counts has the set of its node.
    dealt = sets.join(areas, ["node", "set_a", "set_b"]).select("area", "node", "sketch", "shingles")
    ordered = dealt.repartition(compute_partitions(docs.sparkSession), "area").sortWithinPartitions("area", "node")
    return ordered.mapInArrow(_area_groups(percent), "node long, root long")


def _sharing_rare_shingles(nodes: DataFrame, docs: DataFrame, shingle: int, percent: int, staging: Staging) -> DataFrame:
    """Pairs of ``nodes`` (node, group) in different groups that share a shingle
    which is among the rarest of both; no pair of similar sets is missing."""

    def scan(block: Block) -> dict[str, object]:
        elements, starts = shingle_sets(block, shingle)
        return {"shingles": pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(elements.view(np.int64)))}

    sets = per_document(docs.join(nodes, F.col("doc_id") == F.col("node"), "left_semi"), scan, "shingles array<long>")
    each = staging.write(sets.select("doc_id", F.size("shingles").alias("n"), F.xxhash64("shingles").alias("set"),
                                     F.explode("shingles").alias("shingle")), "shingles")
    uses = each.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    rarest = F.floor(F.col("n") * (100 - percent) / 100) + 1
    shared = each.join(uses, "shingle").groupBy("doc_id", "n", "set").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared"))
    # Shingles that no other document has come first; they pair nothing.
    left = F.greatest(rarest - F.col("n") + F.size("shared"), F.lit(0)).cast("int")
    rare = shared.select(F.col("doc_id").alias("node"), "n", F.explode(F.slice("shared", F.lit(1), left)["shingle"]).alias("shingle"))
    rare = staging.write(rare.join(nodes, "node"), "rare")
    largest = (rare.groupBy("shingle", "group").agg(F.count("*").alias("size")).groupBy("shingle")
               .agg(F.count("*").alias("groups"), F.max_by("group", "size").alias("largest")).where("groups > 1"))
    rare = rare.join(largest, "shingle")
    x, y = (rare.select("shingle", "largest", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "group")]) for s in "xy")
    return x.where("group_x != largest").join(y.drop("largest"), "shingle").where("group_x != group_y").select(
        F.col("node_x").alias("x"), F.col("node_y").alias("y"), F.col("n_x").alias("nx"), F.col("n_y").alias("ny"))


def _in_steps(sets: DataFrame, docs: DataFrame, shingle: int, percent: int, staging: Staging) -> DataFrame:
    """``(node, root)`` for documents of areas that no task could hold."""
    members = staging.write(sets.select("node", "n", F.explode("bands").alias("band")), "members")
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = staging.write(members.join(shared, "band").select("band", "node", "n"), "shared")
    staging.drop("members")
    sketches = staging.write(sets.select("node", "sketch").join(members.select("node"), "node", "left_semi"), "sketches")

    def linked(pairs: DataFrame) -> DataFrame:
        alike = F.least("nx", "ny") * 100 >= F.greatest("nx", "ny") * percent
        pairs = pairs.where(alike).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
        pairs = staging.write(_likely(pairs, sketches, percent), "pairs")
        return staging.write(_verified(pairs, docs, shingle, percent, "text"), "found")

    first = members.groupBy("band").agg(F.min(F.struct("node", "n")).alias("first"))
    links = linked(members.join(first, "band").where("node != first.node").select(
        F.col("first.node").alias("x"), F.col("node").alias("y"), F.col("first.n").alias("nx"), F.col("n").alias("ny")))
    roots = components(links, staging)
    grouped = members.join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("group"))
    mixed = grouped.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b")
    unsettled = staging.write(grouped.join(mixed, "band", "left_semi").select("node", "group").distinct(), "unsettled")
    more = linked(_sharing_rare_shingles(unsettled, docs, shingle, percent, staging))
    return components(roots.select(F.col("node").alias("x"), F.col("root").alias("y")).union(more), staging)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest id
    that links lead to, its own included) and kept (its id is that one).

    Words are runs of anything but white space, with A-Z lower-cased. A text
    with fewer words than a shingle is one shingle. A null, empty or blank text
    has none and is linked with nothing. Rows without an id take part through
    rows with the same shingles only: without one, they have no component and
    are kept. Rows that repeat an id are compared like any others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    staging = Staging(docs.sparkSession, "near-duplicates")
    signed = staging.write(signatures(docs, shingle), "signatures")
    # One document stands for all that have the same set.
    sets = (signed.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
                 F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")).where("node is not null"))
    earlier = Window.partitionBy("band").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    shared = sets.select("node", F.explode("bands").alias("band")).withColumn("first", F.min("node").over(earlier))
    areas = components(shared.where("first is not null").select("node", "first"), staging)
    areas = areas.union(areas.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("root", "area")
    areas = staging.write(sets.join(areas, "node"), "areas")
    large = areas.groupBy("area").agg(F.sum("n").alias("size")).where(F.col("size") > AREA_SHINGLES)
    small = areas.join(large, "area", "left_anti").select("node", "set_a", "set_b", "sketch", "area")
    roots = staging.write(_in_areas(small, docs, shingle, percent), "roots")
    if not large.isEmpty():
        roots = roots.union(_in_steps(areas.join(large, "area", "left_semi"), docs, shingle, percent, staging))
    # Rows that repeat an id may have brought it into several groups.
    roots = components(roots, staging)
    group = (sets.select("set_a", "set_b", "node").join(roots, "node", "left")
             .select("set_a", "set_b", F.coalesce("root", "node").alias("group")))
    return (signed.join(group, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the
    smallest id stays, with all its columns. Rows that repeat both id and text
    stay once; documents without words are no duplicates of anything."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return (docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_kept")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: sets of 4-word shingles, similarity 0.8."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4)
