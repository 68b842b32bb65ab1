"""SimHash groups against fingerprints and links worked out one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from barwise.llm.gray_index import GrayIndex, join_sets
from barwise.llm.simhash_duplicates import simhash_groups


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], limit: int = 2) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[a] < root[b] and (prints[a] ^ prints[b]).bit_count() <= limit:
                    root[b], changed = root[a], True
    return root


def test_fingerprints_and_groups_equal_a_direct_reading(documents, prose):
    rng = random.Random(1)
    rows = []
    for _ in range(25):
        words = prose(rng.choice((1, 2, 3, 40, 500))).split()
        for _ in range(rng.randrange(1, 6)):
            rows.append(rng.choice((" ", "\n\t", " \x0b ")).join(words))
            words[rng.randrange(len(words))] = "É ñ😀"
    rows += [None, "", " \t\r\n", "One", "ONE\x0c", "x " * 40000, rows[3].upper()]
    rng.shuffle(rows)
    rows = {5 * k + 2: text for k, text in enumerate(rows)}
    expected = {i: fingerprint(text) for i, text in rows.items()}
    found = simhash_groups(documents(list(rows.items()))).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{x:016x}" for i, x in expected.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == groups(expected)
    assert len(set(groups(expected).values())) < len(rows) - 10


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_index_finds_every_near_pair_of_a_bucket_once(limit):
    rng = random.Random(limit)
    prints, buckets = [], []
    for bucket, size in enumerate((1, 700, 3, 60, 1, 1)):
        centre, found = rng.getrandbits(64), set()
        while len(found) < size:
            found.add(centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) if rng.random() < 0.8
                      else rng.getrandbits(64))
        prints += found
        buckets += [bucket] * size
    index = GrayIndex(np.array(prints, np.uint64), np.array(buckets))
    pairs = [(min(x, y), max(x, y)) for a, b in index.near(limit) for x, y in zip(index.order[a].tolist(), index.order[b].tolist())]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(x, y) for y in range(len(prints)) for x in range(y)
                          if buckets[x] == buckets[y] and (prints[x] ^ prints[y]).bit_count() <= limit}


def test_joined_sets_name_their_smallest_place():
    root = np.arange(10)
    join_sets(root, np.array([9, 3, 4]), np.array([3, 2, 5]))
    join_sets(root, np.array([5]), np.array([9]))
    assert root.tolist() == [0, 1, 2, 2, 2, 2, 6, 7, 8, 2]


def test_rows_without_or_with_repeated_ids(documents, prose):
    text, other = prose(60), prose(60)
    docs = documents([(5, text), (5, other), (None, text), (9, other), (3, text), (None, prose(40)), (5, text)])
    found = sorted(((r["doc_id"], r["component_id"]) for r in simhash_groups(docs).collect()), key=str)
    assert found == sorted([(5, 3), (5, 3), (5, 3), (3, 3), (9, 3), (None, 3), (None, None)], key=str)


def test_empty_table(documents):
    found = simhash_groups(documents([]))
    assert found.count() == 0 and found.columns == ["doc_id", "fingerprint", "component_id"]
