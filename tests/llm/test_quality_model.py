"""The factorisation machine: its identity, and accuracy on unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barwise.llm.quality_model import FACTORS, FactorisationMachine, fit_quality, score_quality


def test_linear_time_sum_equals_the_sum_over_pairs():
    machine = FactorisationMachine(np.random.default_rng(0).normal(size=(50, 3)))
    machine.weights[:] = np.random.default_rng(1).normal(size=len(machine.weights))
    features = np.array([3, 17, 900, 5, 3])
    values = np.array([0.5, 1.0, -2.0, 1.5, 0.25])
    odds, _ = machine.odds(features, values, np.zeros(5, np.int64), 1)
    expected = machine.bias + (machine.weights[features] * values).sum()
    for i in range(5):
        for j in range(i):
            expected += sum(machine.vectors[f][features[i]] * machine.vectors[f][features[j]] for f in range(FACTORS)) * values[i] * values[j]
    assert odds[0] == pytest.approx(expected)


@pytest.fixture()
def labelled(spark, documents, prose):
    """Good texts are prose; bad ones repeat lines or hold sales talk."""
    rng = random.Random(12)
    rows, labels = [], []
    for k in range(900):
        good = k % 3 > 0
        text = prose(rng.randrange(40, 200))
        if not good:
            text = (prose(6) + "\n") * 12 if rng.random() < 0.5 else text + " buy cheap now" * 8
        rows.append((k, text))
        labels.append((k, int(good)))
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int")


def test_unseen_texts_are_told_apart(labelled):
    docs, labels = labelled
    machine = fit_quality(docs, labels.where("doc_id % 5 != 2"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, machine).collect()}
    unseen = [k for k in scores if k % 5 == 2]
    assert np.mean([(scores[k] >= 0.7) == (k % 3 > 0) for k in unseen]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())


def test_odd_rows_and_missing_labels(spark, labelled, documents, prose):
    docs, labels = labelled
    odd = documents([(1, None), (1, ""), (None, prose(30)), (2, prose(20000))])
    machine = fit_quality(docs, labels.union(spark.createDataFrame([(None, 1), (3, None), (10 ** 9, 1)], labels.schema)),
                          metadata=("n_chars",))
    scores = score_quality(odd, machine, metadata=("n_chars",)).collect()
    assert len(scores) == 4 and all(0 <= r["score"] <= 1 for r in scores)
    assert score_quality(documents([]), machine, metadata=("n_chars",)).count() == 0
    assert fit_quality(docs, labels.limit(0)) is None
    assert {r["score"] for r in score_quality(odd, None).collect()} == {0.5}
