"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from barwise.llm import letter_trie, spelling_variants as module
from barwise.llm.letter_trie import Letters
from barwise.llm.spelling_variants import spelling_variants
from barwise.llm.text_scan import Block


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_all_pairs(texts: list, least: int = 7) -> dict:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def misspell(word: str, rng: random.Random) -> str:
    k = rng.randrange(len(word))
    return word[:k] + rng.choice(("", rng.choice("abtéÿ"), word[k] + rng.choice("aabé"))) + word[k + 1:]


@pytest.mark.parametrize("chunk", [50, 1 << 18])
def test_variants_equal_those_of_all_pairs(documents, chunk, monkeypatch):
    monkeypatch.setattr(module, "CHUNK", chunk)
    monkeypatch.setattr(letter_trie, "MAX_OPEN", 64 if chunk == 50 else 1 << 19)
    rng = random.Random(chunk)
    texts = []
    for _ in range(25):
        words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(6, 12)))]
        for _ in range(3):
            words += [misspell(w, rng) for w in words for _ in range(2)]
        texts += [" ".join([w] * rng.choice((1, 2, 2, 3, 25, 300))) for w in words]
    texts += [None, "", "Ünderstood,UNDERSTOOD understood understłood", "aaaaaaaa aaaaaaaa aaaaaaa-aaaaaaa", "x" * 5000, "x" * 5000,
              "x" * 4999 + " " + "x" * 4999, "Straße×x straße×x strasse×x"]
    found = spelling_variants(documents(list(enumerate(texts)))).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == by_all_pairs(texts)
    assert len({r["word"] for r in found}) == len(found)
    assert sum(r["form"] is not None for r in found) > 50


def test_roots_follow_several_forms(documents):
    counts = {"abcdefg": 3000, "abcdefgh": 200, "abcdefghi": 20, "abcdefghij": 2, "zzzzzzzz": 2}
    found = spelling_variants(documents([(1, " ".join(w for w, n in counts.items() for _ in range(n)))])).collect()
    assert {r["word"]: r["root"] for r in found} == {w: "zzzzzzzz" if w[0] == "z" else "abcdefg" for w in counts}


def test_one_edit_apart():
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 6))) for _ in range(200)})
    data = np.frombuffer("".join(words).encode(), np.uint8)
    letters = Letters(Block(0, data, np.concatenate(([0], np.cumsum([len(w) for w in words])))))
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    a, b = a[a != b], b[a != b]
    assert letters.one_edit_apart(a, b).tolist() == [one_edit(words[x], words[y]) for x, y in zip(a, b)]


def test_empty_table(documents):
    assert spelling_variants(documents([])).count() == 0
    assert spelling_variants(documents([(1, None), (2, "short words")])).count() == 0
