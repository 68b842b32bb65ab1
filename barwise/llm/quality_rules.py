"""Quality rules as a short-circuit cascade.

A document is kept when it passes every rule, so the order of the rules changes
the work but not the result. On a sample, each rule's running time and share of
rejections are measured; the rules then run by rejections per second, each only
on the documents that passed all before it.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.text_scan import Block, Words, blocks, inner_windows, mix, per_document, windows, words
from barwise.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _same_as_earlier(keys: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """Per owner, how many keys equal an earlier one of the same owner."""
    own = mix(keys + owner.astype(np.uint64))
    order = np.argsort(own)
    again = own[order][1:] == own[order][:-1]
    return np.bincount(owner[order][1:][again], minlength=owners)


def _repeat_words(found: Words) -> np.ndarray:
    """Per document, words in 3-word windows that the document holds twice or more."""
    counts = np.diff(found.first)
    at = np.flatnonzero(inner_windows(found, 3))
    owner = np.repeat(np.arange(len(counts)), counts)
    keys = mix(windows(found.hash, 3)[at] + owner[at].astype(np.uint64))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    repeated = at[order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]] if len(at) else at
    covered = np.zeros(len(found.start), bool)
    for k in range(3):
        covered[repeated + k] = True
    total = np.concatenate(([0], np.cumsum(covered)))
    return np.diff(total[found.first])


def text_statistics(block: Block) -> dict[str, np.ndarray]:
    """The counts that every document gets, whatever the rules decide."""
    found = words(block, lower=False)
    breaks = np.flatnonzero(block.data == 0x0A)
    start = np.union1d(block.offsets[:-1], breaks + 1)
    start = start[start < len(block.data)]
    next_break = np.append(breaks, len(block.data))[np.searchsorted(breaks, start)]
    end = np.minimum(next_break, block.offsets[1:][block.owner(start)])
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[filled], end[filled]
    owner = block.owner(start)
    white = np.isin(block.data, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
    return {
        "n_words": np.diff(found.first),
        "word_chars": block.count(~white & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.count_of(SYMBOLS),
        "n_dup_lines": _same_as_earlier(block.prefix_hash()(start, end), owner, len(block)),
        "n_repeat_words": _repeat_words(found),
        "n_lines": np.bincount(owner, minlength=len(block)),
    }


Rule = Callable[[Block, dict[str, np.ndarray]], np.ndarray]


def _many_symbols(block: Block, counts: dict[str, np.ndarray]) -> np.ndarray:
    """More than one symbol in ten words."""
    return 10 * counts["n_symbols"] > counts["n_words"]


def _odd_word_length(block: Block, counts: dict[str, np.ndarray]) -> np.ndarray:
    """Words of under 2 or over 20 characters on average."""
    return (counts["word_chars"] < 2 * counts["n_words"]) | (counts["word_chars"] > 20 * counts["n_words"])


def _repeated_lines(block: Block, counts: dict[str, np.ndarray]) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    return 2 * counts["n_dup_lines"] > counts["n_lines"]


def _shouting(block: Block, counts: dict[str, np.ndarray]) -> np.ndarray:
    """Over half of the ASCII letters are capitals."""
    capitals = block.count((block.data >= 0x41) & (block.data <= 0x5A))
    small = block.count((block.data >= 0x61) & (block.data <= 0x7A))
    return capitals > small


def _one_word(block: Block, counts: dict[str, np.ndarray]) -> np.ndarray:
    """A single word makes up more than 30 % of the words."""
    found = words(block)
    out = np.zeros(len(block), bool)
    for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
        own = np.sort(found.hash[a:b])
        step = int(0.3 * len(own)) + 1
        out[i] = (own[step - 1:] == own[:len(own) - step + 1]).any()
    return out


def _compresses(block: Block, counts: dict[str, np.ndarray]) -> np.ndarray:
    """The text shrinks to under a tenth, as text made of one pattern does."""
    return np.array([10 * len(zlib.compress(block.data[a:b], 1)) < b - a
                     for a, b in zip(block.offsets[:-1], block.offsets[1:])], bool)


RULES: dict[str, Rule] = {
    "many_symbols": _many_symbols, "odd_word_length": _odd_word_length, "repeated_lines": _repeated_lines,
    "shouting": _shouting, "one_word": _one_word, "compresses": _compresses,
}


def rule_order(docs: DataFrame, rules: dict[str, Rule], sample_rows: int) -> list[str]:
    """Rule names by rejections per second on a sample of at most ``sample_rows``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                counts, rows = text_statistics(block), []
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected = int(rule(block, counts).sum())
                    rows.append({"rule": name, "seconds": time.perf_counter() - began, "rejected": rejected})
                yield pa.RecordBatch.from_pylist(rows)

    fraction = min(1.0, 2 * sample_rows / max(1, docs.count()))
    sample = docs.select("text").sample(fraction, seed=11).limit(sample_rows)
    measured = (sample.mapInArrow(measure, "rule string, seconds double, rejected long").groupBy("rule")
                .agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect())
    rate = {row["rule"]: row["rate"] for row in measured}
    return sorted(rules, key=lambda name: -rate.get(name, 0))


def judge(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = 2000,
          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` with the text's counts, base_failed and kept.

    ``base_failed``: fewer than 50 words, or over half of the words lie in
    3-word windows that the text repeats. ``kept``: neither that nor rejected
    by a rule. A null or empty text has no words, so it fails.
    """
    order = rule_order(docs, rules, sample_rows)

    def scan(block: Block) -> dict[str, object]:
        counts = text_statistics(block)
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
        passed = ~failed
        left, own = block.take(passed), {k: v[passed] for k, v in counts.items()}
        for name in order:
            if not len(left):
                break
            good = ~rules[name](left, own)
            passed[np.flatnonzero(passed)[~good]] = False
            if not good.all():
                left, own = left.take(good), {k: v[good] for k, v in own.items()}
        return counts | {"base_failed": failed, "kept": passed}

    return per_document(docs, scan, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                        "n_repeat_words long, base_failed boolean, kept boolean", keep=keep)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns."""
    held = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "text")
    return judge(held, keep=("document", "text")).where("kept").select("document.*", "text").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
