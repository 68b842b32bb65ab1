"""Benchmark passages against a search of all windows in plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest

from barwise.llm.decontamination import benchmark_hits, contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id string, text string"


def cut(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(docs: list[tuple], items: list[tuple]) -> dict[int, tuple]:
    out = {}
    for doc_id, text in docs:
        words, hit, ids = cut(text), set(), set()
        for item, passage in items:
            own = cut(passage)
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(item or "")
        out[doc_id] = (len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit))
    return out


@pytest.fixture()
def case(spark, prose):
    long_item, other = prose(30), prose(14)
    items = [("q1", long_item), ("q2", other), ("q10", "Two words"), ("q3", None), ("q4", "?!"), (None, prose(12)), ("q2", other),
             ("q5", long_item[:200])]
    docs = [prose(500), prose(20) + " " + long_item + " " + prose(5), other.upper().replace(" ", ", "), None, "", "two",
            "so, TWO--words. two words", " ".join(long_item.split()[:9]), " ".join(long_item.split()[3:13]), items[5][1],
            long_item + " " + long_item]
    return list(enumerate(docs)), items


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_hits_equal_those_of_a_full_search(spark, documents, case, max_broadcast):
    docs, items = case
    expected = searched(docs, items)
    table = benchmark_hits(documents(docs).select("doc_id", "text"), spark.createDataFrame(items, ITEMS), max_broadcast=max_broadcast)
    for row in table.collect():
        places = {k for w in row["found"] for k in range(w["at"], w["at"] + w["length"])}
        ids = {w["item"] for w in row["found"]}
        assert (row["n_words"], len(places), len(ids)) == expected[row["doc_id"]][:3]


def test_report_of_given_tables(spark, documents, case, scratch_dir):
    docs, items = case
    documents(docs).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert {r[0]: tuple(r)[1:] for r in contamination(spark, scratch_dir).collect()} == searched(docs, items)


def test_clean_documents_stay_unchanged(spark, documents, case):
    docs, items = case
    clean = {k for k, row in searched(docs, items).items() if not row[-1]}
    table = documents(docs)
    left = remove_contaminated(table, spark.createDataFrame(items, ITEMS))
    assert left.schema == table.schema
    assert sorted(left.collect(), key=str) == sorted((r for r in table.collect() if r["doc_id"] in clean), key=str)


def test_empty_tables(spark, documents, case):
    docs, items = case
    assert remove_contaminated(documents([]), spark.createDataFrame(items, ITEMS)).count() == 0
    assert remove_contaminated(documents(docs), spark.createDataFrame([], ITEMS)).count() == len(docs)
