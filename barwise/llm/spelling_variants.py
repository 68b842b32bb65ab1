"""Spelling variants: rare words one edit away from a much more frequent one.

Two words that differ by one edit agree on the rest. With a word cut into three
parts, the edit lies in one of them and the other two are equal. So each word is
dealt once for every part that may hold the edit, into the bucket of words with
the same letters elsewhere; and once more in the cut of words one letter shorter.
A trie of letter counts then finds the pairs of a bucket. What leaves a task is one
row for each word that has near ones there, never the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.letter_trie import Letters, LetterTrie
from barwise.llm.staging import Staging
from barwise.llm.text_scan import Block
from barwise.session import compute_partitions

PARTS = 3
#: Words searched at once are about this many, in whole buckets.
CHUNK = 1 << 18
#: Different words that a task counts before it passes the counts on.
MAX_COUNTED = 1 << 20
_FOUND = "word binary, n_near long, best_n long, best binary"


def latin_words(text: str, least: int = 1) -> list[bytes]:
    """Maximal runs of letters up to U+00FF, as Latin-1 with A-Z in lower case,
    of at least this many letters."""
    return re.findall(b"[a-z\xc0-\xff]{%d,}" % least, text.encode("latin-1", "replace").lower())


def word_counts(docs: DataFrame, least: int, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each word of at least ``least`` letters occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              names=["word", "n"])
            counts.clear()
            return made

        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    counts.update(latin_words(value.as_py(), least))
                if len(counts) >= MAX_COUNTED:
                    yield counted()
        yield counted()

    return docs.select(F.col(text)).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _dealt(words: DataFrame, least: int) -> DataFrame:
    """Words with their buckets. ``part`` is twice the part left open, plus one
    for words with a letter more than the cut is made for."""
    size = F.length("word")

    def bucket(part: int, longer: int) -> Column:
        cut = size - longer
        left, right = F.floor(cut * part / PARTS).cast("int"), (cut - F.floor(cut * (part + 1) / PARTS)).cast("int")
        rest = F.concat(F.substring("word", F.lit(1), left), F.substring("word", size - right + 1, right))
        return F.when(cut >= least, F.struct(F.xxhash64(cut, F.lit(part), rest).alias("bucket"),
                                             F.lit(2 * part + longer).cast("int").alias("part")))

    each = F.array_compact(F.array(*[bucket(part, longer) for part in range(PARTS) for longer in (0, 1)]))
    return words.withColumn("each", F.explode(each)).select("each.bucket", "each.part", "word", "n")


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and bucket: its near words in number, and the most frequent one.
    Rows come sorted by bucket and word."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        word = rows.column("word").combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(word.buffers()[1], np.int64, len(word) + 1, word.offset * 8)
        data = np.frombuffer(word.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        words = Block(0, data, offsets - offsets[0])
        part, n = rows.column("part").to_numpy(), rows.column("n").to_numpy()
        letters, cut = Letters(words), np.diff(words.offsets) - part % 2
        pairs = [(np.zeros(0, np.int64),) * 2]
        for a, b in LetterTrie(words, rows.column("bucket").to_numpy()).candidates():
            fits = (part[a] // 2 == part[b] // 2) & (cut[a] == cut[b]) & (part[a] % 2 + part[b] % 2 < 2)
            a, b = a[fits], b[fits]
            near = letters.one_edit_apart(a, b)
            a, b = a[near], b[near]
            # If the part before this one may hold the edit too, the pair counts there.
            open_part, left = part[a] // 2, cut[a] * (part[a] // 2) // PARTS
            tail = cut[a] - left
            before = letters.same(a, b, letters.size[a] - tail, letters.size[b] - tail, tail)
            first = (open_part == 0) | ~before
            pairs.append((a[first], b[first]))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        a, b = np.concatenate((a, b)), np.concatenate((b, a))
        order = np.lexsort((b, -n[b], a))
        a, b = a[order], b[order]
        own, first, count = np.unique(a, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [word.take(pa.array(own)).cast(pa.binary()), pa.array(count.astype(np.int64)), pa.array(n[b[first]]),
             word.take(pa.array(b[first])).cast(pa.binary())], names=["word", "n_near", "best_n", "best"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= CHUNK:
            rows = pa.Table.from_batches(held)
            buckets = rows.column("bucket").to_numpy()
            whole = int(np.searchsorted(buckets, buckets[-1]))
            if whole:
                yield search(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
            size -= whole
    if size:
        yield search(pa.Table.from_batches(held))


def _follow(forms: DataFrame, staging: Staging) -> DataFrame:
    """``(word, root)``: from each word of ``forms`` (word, form), the last form
    that forms lead to. Every round doubles the steps taken; since each form is
    more frequent than its word, there is no way back."""
    reached = staging.write(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staging.write(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")), "roots")
        reached = step.drop("moved")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least: int = 7, occurrences: int = 2, dominance: int = 10, text: str = "text") -> DataFrame:
    """Per word of at least ``least`` letters and ``occurrences`` uses in the
    texts: word, form, root, n, n_near and form_n.

    A word is a maximal run of letters up to U+00FF with A-Z in lower case. Near
    words differ by one inserted, deleted or replaced letter; n_near counts them.
    The form is the most frequent near word (of equally frequent ones the first in
    code-point order) if it occurs at least ``dominance`` times as often, else
    null. The root is where forms lead in the end, or the word itself. Null and
    empty texts have no words; repeated rows count each time.
    """
    staging = Staging(docs.sparkSession, "spelling")
    words = staging.write(word_counts(docs, least, text).where(F.col("n") >= occurrences), "words")
    dealt = (_dealt(words, least).repartition(compute_partitions(docs.sparkSession), "bucket")
             .sortWithinPartitions("bucket", "word"))
    near = (dealt.mapInArrow(_near_words, _FOUND).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("best")))
    best_n = -F.col("best.less")
    dominant = best_n >= dominance * F.col("n")
    found = staging.write(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, F.col("best.best")).alias("form"),
        F.when(dominant, best_n).alias("form_n")), "found")
    roots = _follow(found.where("form is not null"), staging)
    result = found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return result.select(*[F.decode(c, "ISO-8859-1").alias(c) for c in ("word", "form", "root")], "n", "n_near", "form_n")
