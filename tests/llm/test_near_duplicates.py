"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from barwise.llm import near_duplicates as module
from barwise.llm.components import components
from barwise.llm.near_duplicates import keep_one_of_each_group, near_duplicates, super_min_hash
from barwise.llm.staging import Staging

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, size: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k:k + size]) for k in range(len(words) - size + 1))


def compared_in_full(rows: list[tuple], size: int, percent: int) -> dict[int, int]:
    sets = {i: shingle_set(text, size) for i, text in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(root[a], root[b])
                    changed |= root[a] != low or root[b] != low
                    root[a] = root[b] = low
    return root


def edited(text: str, changes: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(params=["areas", "steps"])
def way(request, monkeypatch):
    """Both ways to compare documents: whole areas in a task, and in steps."""
    if request.param == "steps":
        monkeypatch.setattr(module, "AREA_SHINGLES", 0)


@pytest.mark.parametrize("shingle", [4, 5])
def test_groups_equal_those_of_all_pairs(documents, prose, shingle, way):
    rng = random.Random(1)
    rows = []
    for _ in range(12):
        text = prose(rng.choice((3, 30, 120, 400)))
        rows.append(text)
        # A chain, in which the ends need not be similar themselves.
        for _ in range(rng.randrange(6)):
            text = edited(text, rng.choice((0, 1, 2, 9)), rng)
            rows.append(text if rng.random() < 0.7 else text.upper())
    rows += [None, "", " \t\n", "one", "One", "one two"]
    rng.shuffle(rows)
    rows = [(3 * k + 7, text) for k, text in enumerate(rows)]
    expected = compared_in_full(rows, shingle, 80)
    found = near_duplicates(documents(rows), shingle).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    for r in found:
        assert r["kept"] == (r["doc_id"] == r["component_id"])
        assert r["n_shingles"] == len(shingle_set(dict(rows)[r["doc_id"]], shingle))


def test_a_large_group_of_near_copies_is_one_group(documents, prose, way):
    rng = random.Random(2)
    text = prose(200)
    rows = [(k, edited(text, rng.randrange(3), rng)) for k in range(400)] + [(k, prose(50)) for k in range(400, 420)]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(rows)).collect()}
    assert {found[k] for k in range(400)} == {0}
    assert all(found[k] == k for k in range(400, 420))


def test_rows_without_or_with_repeated_ids(documents, prose, way):
    text, other = prose(60), prose(60)
    docs = documents([(5, text), (5, other), (None, text), (9, other), (None, prose(40)), (5, text)])
    found = sorted(((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()), key=str)
    assert found == sorted([(5, 5), (5, 5), (5, 5), (9, 5), (None, 5), (None, None)], key=str)


def test_one_document_of_each_group_stays_with_its_columns(documents, prose):
    text = prose(80)
    docs = documents([(4, text), (2, text + " end"), (8, prose(80)), (9, ""), (10, None)])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 8, 9, 10]


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
    assert keep_one_of_each_group(documents([])).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    shared, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (600, 200, 200))
    elements = np.concatenate((shared, a, shared, b))
    owner = np.repeat([0, 1], 800)
    one, other = super_min_hash(elements, owner, 2, 1024)
    assert abs((one == other).mean() - 0.6) < 0.05


def test_a_long_chain_is_one_component(spark):
    links = [(k, k + 1) for k in range(1, 300)] + [(1000, 1001), (1002, 1001), (7000, 7000)]
    random.Random(4).shuffle(links)
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r["node"]: r["root"] for r in components(table, Staging(spark, "test")).collect()}
    assert found == {k: 1 for k in range(2, 301)} | {1001: 1000, 1002: 1000}
