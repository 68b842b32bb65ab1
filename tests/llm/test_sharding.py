"""Balance, places and stability of shards."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from barwise.llm.sharding import assign_shards, first_map, latest_map, rebalance


def test_shards_hold_near_equal_bytes_and_places_have_no_gaps(documents, prose):
    rng = random.Random(10)
    rows = [(k, prose(rng.choice((0, 5, 50, 400)))) for k in range(3000)] + [(k, None) for k in range(3000, 3010)]
    texts = dict(rows)
    total, places = defaultdict(int), defaultdict(list)
    for row in assign_shards(documents(rows), shards=16).collect():
        data = (texts[row["doc_id"]] or "").encode()
        assert row["size"] == len(data) + 1 and row["text_crc32"] == zlib.crc32(data)
        total[row["shard"]] += row["size"]
        places[row["shard"]].append(row["slot"])
    assert sorted(total) == list(range(16))
    assert max(total.values()) - min(total.values()) <= 0.002 * max(total.values())
    assert all(sorted(own) == list(range(len(own))) for own in places.values())


def test_rebalancing_moves_few_slots():
    rng = random.Random(11)
    loads = {slot: rng.randrange(900, 1100) for slot in range(4096)}
    before = first_map(16)
    after = rebalance(before, loads, 16)
    assert sum(a != b for a, b in zip(before, after)) < 200
    # One more shard takes its share, and the others only give.
    grown = rebalance(after, loads, 17)
    moved = [b for a, b in zip(after, grown) if a != b]
    assert 4096 / 17 * 0.9 < moved.count(16) < 4096 / 17 * 1.1
    sizes = [sum(loads[s] for s, shard in enumerate(grown) if shard == k) for k in range(17)]
    assert max(sizes) - min(sizes) < 1000


def test_later_documents_edit_the_stored_map(spark, documents, prose, tmp_path):
    path = str(tmp_path / "map")
    rows = [(k, prose(1 + k % 50)) for k in range(2000)]
    before = {r["doc_id"]: r["shard"] for r in assign_shards(documents(rows), 4, 256, path).collect()}
    version, stored = latest_map(spark, path)
    assert version == 0
    rows += [(k, prose(60)) for k in range(2000, 2200)]
    after = {r["doc_id"]: (r["virtual_slot"], r["shard"]) for r in assign_shards(documents(rows), 4, 256, path).collect()}
    version, edited = latest_map(spark, path)
    assert version == 1 and all(edited[slot] == shard for slot, shard in after.values())
    moved = {slot for slot in range(256) if stored[slot] != edited[slot]}
    assert 0 < len(moved) < 64
    assert all((after[k][1] != shard) == (after[k][0] in moved) for k, shard in before.items())


def test_odd_rows(documents):
    assert assign_shards(documents([])).count() == 0
    rows = assign_shards(documents([(None, None), (None, "a"), (1, "a"), (1, "a"), (1, None)]), shards=2).collect()
    assert len(rows) == 5 and len({(r["shard"], r["slot"]) for r in rows}) == 5
