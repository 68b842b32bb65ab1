"""Made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

import pytest

VOCABULARY = [a + b + c for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("ra", "li", "no", "pe", "du")
              for c in ("", "s", "n", "ta", "ver", "qui", "é")]


@pytest.fixture()
def prose():
    """``prose(n)``: n random words; the same on every run."""
    rng = random.Random(5)
    return lambda n: " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture()
def documents(spark):
    """``documents(rows)``: a table from ``(doc_id, text)`` pairs, with columns
    whose names an operator may use itself."""

    def make(rows):
        full = [(i, text, "en", "made-up", len(text or ""), True, 1) for i, text in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, kept boolean, n_words int")

    return make
