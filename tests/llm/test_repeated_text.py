"""Repeated passages against a count of all strings of the given length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from barwise.llm import repeated_text
from barwise.llm.repeated_text import LENGTH, cut_repeats, remove_repeats
from barwise.llm.suffix_array import suffix_array


def brute(texts: list[str | None]) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k:k + LENGTH] for d in data for k in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - LENGTH + 1):
            if times[d[k:k + LENGTH]] > 1:
                gone[k:k + LENGTH] = [True] * LENGTH
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


@pytest.fixture()
def texts(prose):
    rng = random.Random(6)
    passages = [prose(n) for n in (25, 40, 80, 200)]
    made = [None, "", "short", "x" * LENGTH, "x" * (LENGTH - 1), "ab" * 400, "é" * 150, "é" * 101, prose(2000)]
    for _ in range(40):
        parts = [prose(rng.randrange(60)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(passages)[rng.randrange(40):])
        made.append(" ".join(parts))
    return made + made[20:23] + [passages[3], passages[3] + passages[3]]


def found(docs):
    rows = sorted(remove_repeats(docs).collect(), key=lambda r: r["doc_id"])
    return [(r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["remaining"]).hexdigest()) for r in rows]


def test_removed_bytes_equal_those_of_all_strings_counted(documents, texts):
    assert found(documents(list(enumerate(texts)))) == brute(texts)


def test_crowded_anchors_give_the_same_result(documents, texts, monkeypatch):
    monkeypatch.setattr(repeated_text.repeated_ranges, "__defaults__", (2,))
    assert found(documents(list(enumerate(texts)))) == brute(texts)


def test_rows_that_share_an_id_are_copies(documents, prose):
    text = prose(80)
    rows = remove_repeats(documents([(1, text), (1, text), (None, prose(90))])).collect()
    assert sorted(r["n_removed"] for r in rows) == [0, len(text.encode()), len(text.encode())]


def test_cut_documents_are_whole_characters_and_keep_their_columns(documents, prose):
    shared = "é" * 120
    docs = documents([(1, prose(30) + "a" + shared), (2, "ü" + shared + prose(30)), (3, None), (4, prose(9))])
    cut = cut_repeats(docs)
    assert cut.schema.names == docs.schema.names
    rows = {r["doc_id"]: r for r in cut.collect()}
    assert "é" not in rows[1]["text"][-5:] and "�" not in rows[1]["text"] + rows[2]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
    assert cut_repeats(documents([])).count() == 0


def test_suffix_array_is_in_order():
    rng = np.random.default_rng(8)
    for letters in (1, 2, 4, 200):
        text = rng.integers(1, letters + 1, 500).astype(np.uint8)
        data = text.tobytes()
        depth = 40
        keys = [data[k:k + depth] for k in suffix_array(text, depth)]
        assert keys == sorted(keys)
        assert sorted(suffix_array(text, depth)) == list(range(500))
