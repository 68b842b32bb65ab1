"""Scanning UTF-8 text with NumPy, a bounded block of documents at a time.

Operators that look at every word of every document run inside Spark tasks
through ``mapInArrow``. An Arrow string column already is one byte buffer with
offsets, so words, hashes and windows are found for a whole block of documents
with a few array passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

WHITE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of words made of letters and digits: ASCII ones and all non-ASCII.
ALNUM = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
NON_WHITE = bytes(b for b in range(256) if b not in WHITE)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


@lru_cache(maxsize=4)
def _member(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


class _Powers:
    """Powers of an odd base and of its inverse, grown on demand."""

    base = np.uint64(0xD6E8FEB86659FD93)
    inverse = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, factor in (("up", cls.base), ("down", cls.inverse)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


@dataclass
class Block:
    """Consecutive documents: their bytes, and ``offsets[i]:offsets[i + 1]`` of each."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hash(self, lower: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function giving the hash of the bytes from each start to each end."""
        up, down = _Powers.get(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_codes(lower)[self.data] * up[:-1], out=total[1:])
        return lambda start, end: mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))

    def runs(self, chars: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of these bytes; none crosses documents."""
        inside = _member(chars)[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        before[self.offsets[:-1][filled]] = False
        after[self.offsets[1:][filled] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The document, counted from 0 in this block, that holds each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, which: np.ndarray) -> Block:
        """A block of only the documents where ``which`` is true."""
        sizes = np.diff(self.offsets)
        return Block(0, self.data[np.repeat(which, sizes)], np.concatenate(([0], np.cumsum(sizes[which]))))

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each document are marked."""
        total = np.concatenate(([0], np.cumsum(marked)))
        return np.diff(total[self.offsets])

    def count_of(self, chars: bytes) -> np.ndarray:
        """How many bytes of each document are among these."""
        return self.count(_member(chars)[self.data])


@dataclass
class Words:
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    #: Words ``first[i]:first[i + 1]`` belong to document i of the block.
    first: np.ndarray


def words(block: Block, chars: bytes = NON_WHITE, lower: bool = True) -> Words:
    start, end = block.runs(chars)
    return Words(start, end, block.prefix_hash(lower)(start, end), np.searchsorted(start, block.offsets))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each n consecutive values, by the place of the first."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * _Powers.base + hashes[k:k + size]
    return mix(out)


def inner_windows(found: Words, n: int) -> np.ndarray:
    """Whether the n words from each place on lie in one document."""
    size = max(0, len(found.start) - n + 1)
    inside = np.ones(size, bool)
    for k in range(1, n):
        breaks = found.first[1:-1] - k
        inside[breaks[(breaks >= 0) & (breaks < size)]] = False
    return inside


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents of about this many
    bytes; a longer document is a block of its own. A null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, len(texts))
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def per_document(docs: DataFrame, scan: Callable[..., dict[str, object]], schema: str, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",), given: tuple[str, ...] = ()) -> DataFrame:
    """Add to the kept columns of each document what ``scan`` returns for its
    block: one value per document and column of ``schema``. ``scan`` also gets
    the Arrow columns named in ``given``. The text itself may be kept; it is sent
    to the task once."""
    sent = ["_text" if c == text else f"_{i}" for i, c in enumerate(keep)]
    kept = docs.select(*[F.col(c).alias(name) for c, name in zip(keep, sent) if c != text], F.col(text).alias("_text"),
                       *[F.col(c).alias(f"_given_{c}") for c in given])
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]
    fields = ", ".join([f"_{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)] + [schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("_text")):
                own = batch.slice(block.first, len(block))
                made = scan(block, *[own.column(f"_given_{c}") for c in given])
                yield pa.RecordBatch.from_arrays(
                    [own.column(name) for name in sent]
                    + [x if isinstance(x, pa.Array) else pa.array(x) for x in (made[n] for n in names)],
                    names=[f"_{i}" for i in range(len(keep))] + names)

    return kept.mapInArrow(run, fields).withColumnsRenamed({f"_{i}": c for i, c in enumerate(keep)})
