"""Text quality by a factorisation machine.

A text is its hashed words, its structure (word length, symbols, capitals,
repeated lines and the like, each cut into ranges) and numeric metadata. The
machine adds a weight for each of these and, for each pair of them, the product
of two short vectors. Half of (square of the sum - sum of the squares) gives
all pairs at once, so a score takes time in proportion to the text's length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.quality_rules import text_statistics
from barwise.llm.text_scan import Block, per_document, words
from barwise.sources.tables import read_table

WORD_SLOTS = 1 << 15
RANGES = 16
FACTORS = 8
BATCH = 200


def structure(block: Block, metadata: tuple[pa.Array, ...] = ()) -> np.ndarray:
    """One row of numbers per document: what it is built like, then its metadata."""
    n = text_statistics(block)
    some_words, some_lines = np.maximum(n["n_words"], 1), np.maximum(n["n_lines"], 1)
    capitals = block.count((block.data >= 0x41) & (block.data <= 0x5A))
    letters = capitals + block.count((block.data >= 0x61) & (block.data <= 0x7A))
    own = [np.log1p(n["n_words"]), n["word_chars"] / some_words, n["n_symbols"] / some_words, n["n_dup_lines"] / some_lines,
           n["n_repeat_words"] / some_words, n["n_words"] / some_lines, capitals / np.maximum(letters, 1)]
    given = [np.array(column.cast(pa.float64()).fill_null(-1)) for column in metadata]
    return np.column_stack([*own, *given])


class FactorisationMachine:
    """Weights and vectors for word slots and structure ranges."""

    def __init__(self, examples: np.ndarray):
        """``examples``: structure rows of the training texts, to set the ranges by."""
        self.edges = [np.unique(np.quantile(column, np.arange(1, RANGES) / RANGES)) for column in examples.T]
        size = WORD_SLOTS + RANGES * len(self.edges)
        self.bias = 0.0
        self.weights = np.zeros(size)
        self.vectors = np.random.default_rng(7).normal(0, 0.05, (FACTORS, size))

    def inputs(self, slots: np.ndarray, owner: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, ...]:
        """Feature, value and document of everything that the texts show. Words
        together weigh as much as one structure feature."""
        docs = len(numbers)
        ranges = [WORD_SLOTS + RANGES * k + np.searchsorted(edges, numbers[:, k], side="right")
                  for k, edges in enumerate(self.edges)]
        size = np.maximum(np.bincount(owner, minlength=docs), 1)
        return (np.concatenate([slots, *ranges]),
                np.concatenate([1 / np.sqrt(size[owner]), np.ones(docs * len(ranges))]),
                np.concatenate([owner, np.tile(np.arange(docs), len(ranges))]))

    def odds(self, feature: np.ndarray, value: np.ndarray, owner: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each document, and the sum of its vectors."""
        total = self.bias + np.bincount(owner, self.weights[feature] * value, docs)
        sums = np.empty((FACTORS, docs))
        for k, vector in enumerate(self.vectors):
            part = vector[feature] * value
            sums[k] = np.bincount(owner, part, docs)
            total += (sums[k] ** 2 - np.bincount(owner, part * part, docs)) / 2
        return total, sums

    def fit(self, slots: np.ndarray, starts: np.ndarray, numbers: np.ndarray, labels: np.ndarray, rounds: int = 8) -> None:
        """Gradient steps of AdaGrad over small batches of texts."""
        rng = np.random.default_rng(11)
        size = len(self.weights)
        seen_weights, seen_vectors = np.full(size, 1e-6), np.full((FACTORS, size), 1e-6)
        for _ in range(rounds):
            for batch in np.array_split(rng.permutation(len(labels)), -(-len(labels) // BATCH)):
                owner = np.repeat(np.arange(len(batch)), np.diff(starts)[batch])
                own = np.concatenate([slots[starts[i]:starts[i + 1]] for i in batch])
                feature, value, owner = self.inputs(own, owner, numbers[batch])
                odds, sums = self.odds(feature, value, owner, len(batch))
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[batch]) / len(batch)
                slope = error[owner] * value
                self.bias -= 0.5 * error.sum()
                step = np.bincount(feature, slope, size) + 1e-6 * self.weights
                seen_weights += step ** 2
                self.weights -= 0.1 * step / np.sqrt(seen_weights)
                for k, vector in enumerate(self.vectors):
                    step = np.bincount(feature, slope * (sums[k][owner] - vector[feature] * value), size) + 1e-5 * vector
                    seen_vectors[k] += step ** 2
                    vector -= 0.02 * step / np.sqrt(seen_vectors[k])


def _word_slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word, and where each document's words begin."""
    found = words(block)
    return (found.hash & np.uint64(WORD_SLOTS - 1)).astype(np.int32), found.first


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (),
                max_training_rows: int = 8000) -> FactorisationMachine | None:
    """Learn from the documents named in ``labels`` (doc_id, quality from 0 to 1).

    About ``max_training_rows`` labels, drawn at random, are used. Ids with
    several labels count by their mean. None if no labelled document exists.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("_label"))
    labels = labels.sample(min(1.0, max_training_rows / max(1, labels.count())), seed=13)

    def scan(block: Block, *given: pa.Array) -> dict[str, object]:
        slots, first = _word_slots(block)
        return {"slots": pa.ListArray.from_arrays(first.astype(np.int32), pa.array(slots)),
                "numbers": pa.array(list(structure(block, given)), pa.list_(pa.float64()))}

    # The sample has a set size, so it can go to every task.
    chosen = docs.join(F.broadcast(labels), "doc_id")
    rows = per_document(chosen, scan, "slots array<int>, numbers array<double>", keep=("_label",), given=metadata).toArrow()
    if not len(rows):
        return None
    slots = rows["slots"].combine_chunks()
    numbers = np.array(rows["numbers"].to_pylist())
    machine = FactorisationMachine(numbers)
    starts = np.concatenate(([0], np.cumsum(slots.value_lengths().to_numpy())))
    machine.fit(slots.flatten().to_numpy(), starts, numbers, rows["_label"].to_numpy())
    return machine


def score_quality(docs: DataFrame, machine: FactorisationMachine | None, metadata: tuple[str, ...] = (),
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` with ``score``: how likely a text is a good one.

    A null text counts as empty and is scored like any other, and so are
    repeated rows. Without a machine every score is 0.5.
    """
    if machine is None:
        return docs.select(*keep, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scan(block: Block, *given: pa.Array) -> dict[str, object]:
        slots, first = _word_slots(block)
        owner = np.repeat(np.arange(len(block)), np.diff(first))
        odds, _ = shared.value.odds(*shared.value.inputs(slots, owner, structure(block, given)), len(block))
        return {"score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))}

    return per_document(docs, scan, "score double", keep=keep, given=metadata)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether an id falls into one of the folds; null ids fall into none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold(F.col("doc_id"), 4, 2))
    machine = fit_quality(docs, labels, metadata=("n_chars",))
    return score_quality(docs, machine, metadata=("n_chars",)).select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
