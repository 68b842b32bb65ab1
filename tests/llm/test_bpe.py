"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwise.llm.bpe import TokenAutomaton, default_vocabulary, tokenized

ODD = [
    None, "", " ", "a", "don't they'll I'VE 'S", "<|startoftext|>x<|endoftext|>", "<|endoftext|", "1234567890 3.14",
    "Ünïcödé ﬁ Å Å İstanbul ẞ", "日本語のテキスト и русский עברית ไทย हिन्दी", "🤖👩‍👩‍👧 ½ ² Ⅷ ʰ ª º", "\x00\x01​﻿ x y",
    "supercalifragilisticexpialidocious" * 20, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "__init__ == --- ... !!!???", "é ́",
    "ǅ ŉ ͅ", "µ ſ K Å",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_ids_and_text_equal_those_of_the_library(documents, prose, library):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz'ABC  .,éß0123"
    texts = ODD + [prose(3000)] + ["".join(rng.choice(letters) for _ in range(400)) for _ in range(60)]
    rows = tokenized(documents(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids, texts[row["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_merges_apply_in_their_order():
    # A made-up vocabulary in which greedy matching and merge order disagree.
    merges = [("b", "c</w>"), ("a", "b"), ("ab", "c</w>"), ("a", "a")]
    names = ["a", "b", "c", "a</w>", "b</w>", "c</w>", *("".join(m) for m in merges)]
    automaton = TokenAutomaton({name: k for k, name in enumerate(dict.fromkeys(names))}, merges, {}, None, None)
    spelled = {word: [automaton.label[t] for t in automaton.path(word)] for word in ("abc", "abb", "aaab", "aaaa")}
    assert spelled == {"abc": ["a", "bc</w>"], "abb": ["ab", "b</w>"], "aaab": ["aa", "a", "b</w>"], "aaaa": ["aa", "a", "a</w>"]}


def test_columns_stay_and_empty_tables_pass(documents):
    table = tokenized(documents([]))
    assert table.count() == 0
    assert set(table.columns) == {"doc_id", "lang", "source", "n_chars", "kept", "n_words", "token_ids", "n_tokens", "decoded"}


def test_one_worker_encodes_and_decodes(documents):
    plan = tokenized(documents([(1, "one text")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
