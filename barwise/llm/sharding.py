"""Shards of near-equal size through a fixed set of virtual slots.

Every record belongs for good to one of a few thousand slots, by a hash of its
id. A small table maps slots to shards. When shards grow uneven, or their
number changes, only entries of that map are edited and only the records of
those slots move. Maps are stored by version, so that readers can keep to one.

Everything that touches records is DataFrame functions; the driver only sees
one row per slot.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwise.llm.staging import Staging
from barwise.session import work_path
from barwise.sources.tables import read_table

SLOTS = 4096


def slot_of(record_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """A record's slot, by its id; records without an id are spread by text."""
    return F.pmod(F.xxhash64(F.coalesce(record_id.cast("string"), F.sha2(text, 256))), F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The first version: slots dealt in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(shard_of: list[int], loads: dict[int, int], shards: int) -> list[int]:
    """The next version of a map, for these bytes per slot.

    While it narrows the gap, the fullest shard hands a slot to the emptiest,
    the one nearest to half of their difference; when no slot narrows it, two
    slots are swapped instead.
    """
    edited = list(shard_of)
    held = [{s: loads.get(s, 0) for s, owner in enumerate(edited) if owner == k and loads.get(s, 0)} for k in range(shards)]
    totals = [sum(h.values()) for h in held]
    for _ in range(4 * len(edited)):
        full, empty = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[full] - totals[empty]
        moves = [(abs(gap - 2 * size), slot, None) for slot, size in held[full].items()]
        if not moves or min(moves)[0] >= gap:
            small = sorted(held[empty].items(), key=lambda x: x[1])
            moves = [(abs(gap - 2 * (a - b)), s, t) for s, a in held[full].items() for t, b in small[:64] if a > b]
        if gap <= 1 or not moves or min(moves, key=lambda m: m[0])[0] >= gap:
            break
        _, give, take = min(moves, key=lambda m: m[0])
        for slot, source, target in ((give, full, empty), (take, empty, full)):
            if slot is not None:
                size = held[source].pop(slot)
                held[target][slot] = size
                totals[source] -= size
                totals[target] += size
                edited[slot] = target
    return edited


def latest_map(spark: SparkSession, path: str) -> tuple[int, list[int]] | None:
    """The newest stored version of a map and its number, if there is one."""
    try:
        stored = spark.read.schema("slot int, shard int, version int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = stored.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return newest, [r["shard"] for r in stored.where(F.col("version") == newest).orderBy("slot").collect()]


def store_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Add a version; one that is already there is never written over."""
    rows = spark.range(1).select(F.posexplode(F.lit(shard_of)).alias("slot", "shard"))
    rows.coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def assign_shards(docs: DataFrame, shards: int = 16, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Per row: doc_id, size (UTF-8 bytes of the text, plus 1), text_crc32,
    virtual_slot, shard, and the row's place in its shard (``slot``, without
    gaps from 0). Shards hold nearly equal bytes.

    A null text counts as empty. Repeated ids share a slot; rows without an id
    are spread by their text. An empty table gives an empty result.

    With ``map_path``, the newest map stored there is edited instead of a first
    one, so that few records move, and is stored as the next version if it changed.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    staging = Staging(spark, "shards")
    records = staging.write(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(F.col("doc_id"), text, slots).alias("virtual_slot")), "records")
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    stored = latest_map(spark, map_path) if map_path else None
    version, dealt = stored or (-1, first_map(shards, slots))
    if len(dealt) != slots:
        raise ValueError(f"The map in {map_path} has {len(dealt)} slots, not {slots}")
    # Slots of shards that are no longer there are dealt to the others.
    shard_of = rebalance([shard % shards for shard in dealt], {r["virtual_slot"]: r["bytes"] for r in loads}, shards)
    if map_path and (stored is None or shard_of != dealt):
        store_map(spark, map_path, version + 1, shard_of)
    # Where each slot's rows begin within its shard.
    rows, begin, filled = {r["virtual_slot"]: r["rows"] for r in loads}, [], [0] * shards
    for slot, shard in enumerate(shard_of):
        begin.append(filled[shard])
        filled[shard] += rows.get(slot, 0)
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    at = F.col("virtual_slot") + 1
    return records.select(
        "doc_id", "size", "text_crc32", "virtual_slot", F.element_at(F.lit(shard_of), at).alias("shard"),
        (F.element_at(F.lit(begin), at) + place - 1).cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, by the map kept for these tables."""
    map_path = work_path(spark, "slot-maps", hashlib.sha256(tables_dir.encode()).hexdigest()[:16])
    placed = assign_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shards=16, map_path=map_path)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
