"""Byte-pair encoding by a token automaton.

The merges of a vocabulary are compiled into a deterministic automaton over
tokens. It starts with one state per character token and an arc from each to
all others. Each merge (left, right), in order, adds a gadget: the pair may no
longer follow each other as separate tokens wherever both ends still are what
the merge joins, and an arc labelled with the merged token takes their place.
What is left accepts exactly one token sequence for each word: its encoding.

A state is named by the token that leads to it. Arcs number in the billions for
a large vocabulary, so the gadgets are kept as they are (which symbols a token
starts and ends with, and between which merges) and a row of the arc table is
filled in when an encoding first asks for it. Encoding a word follows the arcs
with the longest matching labels first. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.sources.tables import read_table

END = "</w>"
#: Words remembered with their encodings, per task.
REMEMBERED = 250_000
#: Texts are encoded and decoded in groups of about this many characters.
GROUP_CHARS = 4_000_000

# The pieces that the vocabulary's pre-tokenizer keeps; the rest is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters beyond the Latin blocks. Libraries differ in which of them they
#: count as letters, so texts with one are split by the vocabulary's own rules.
BEYOND_LATIN = regex.compile(r"[^\x00-\u024F\u2000-\u206F]")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in such vocabularies:
    printable bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def pack(tokens: list[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)


class TokenAutomaton:
    """States and arcs compiled from merges; see the module's docstring."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int],
                 normalizer, splitter):
        self.normalizer, self.splitter = normalizer, splitter
        self.label = [""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for text, token in (vocabulary | special).items():
            self.label[token] = text
        self.special = special
        self.bytes = {chr(b): letter for b, letter in byte_letters().items()}
        # Each gadget, by the two symbols that it joins, with its order.
        self.joined = {(vocabulary[a], vocabulary[b]): k for k, (a, b) in enumerate(merges)}
        # The first and last symbols of every token over time: (symbol, the
        # merge that made it, the merge that joined it into the next one).
        never = len(merges)
        self.begins = {t: [(t, -1, never)] for t in vocabulary.values()}
        self.ends = dict(self.begins)
        unmade = {vocabulary[a + b] for a, b in merges}
        for k, (a, b) in enumerate(merges):
            whole, left, right = vocabulary[a + b], vocabulary[a], vocabulary[b]
            # Without an arc between its parts, a merge joins nothing.
            if left in unmade or right in unmade or not self._has_arc(left, right, k):
                continue
            unmade.discard(whole)
            self.begins[whole] = [*((s, i, min(j, k)) for s, i, j in self.begins[left]), (whole, k, never)]
            self.ends[whole] = [*((s, i, min(j, k)) for s, i, j in self.ends[right]), (whole, k, never)]
        self.token = {text: token for text, token in vocabulary.items() if token not in unmade}
        # The longest token by its first characters, to start looking there.
        self.reach: dict[str, int] = {}
        for text in self.token:
            body = text.removesuffix(END)
            for head in {body[:1], body[:2], body[:3]}:
                self.reach[head] = max(self.reach.get(head, 0), len(body))
        self.arcs: dict[int, dict[int, bool]] = {}
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> TokenAutomaton:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in content["model"]["merges"]]
        rules = Tokenizer.from_file(path)
        return cls(content["model"]["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]},
                   rules.normalizer, rules.pre_tokenizer)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"arcs": {}, "known": {}}

    def _has_arc(self, state: int, token: int, merges: int | None = None) -> bool:
        """Whether no gadget, or none of the first ``merges``, has closed the
        arc from ``state`` for ``token``."""
        for last, made, gone in self.ends[state]:
            for first, made_too, gone_too in self.begins[token]:
                k = self.joined.get((last, first))
                # Of equal pairs, the one further left is joined first.
                if k is not None and (merges is None or k < merges) and made < k and made_too < k and k < gone and k <= gone_too:
                    return False
        return True

    def path(self, word: str) -> list[int]:
        """The tokens on the only path that spells the word and its end."""
        text, size = word + END, len(word)
        dead: set[tuple[int, int]] = set()
        stack, at, state, tokens = [], 0, -1, []
        token_of, arcs, longest = self.token.get, self.arcs, self.reach
        reach = -1
        while at < size:
            if reach < 0:
                head = word[at:at + 3]
                while head not in longest:
                    head = head[:-1]
                reach = min(size - at, longest[head])
                row = arcs.get(state)
                if row is None:
                    row = arcs[state] = {}
            while reach:
                stop = at + reach
                token = token_of(text[at:] if stop == size else text[at:stop])
                if token is not None and (not dead or (stop, token) not in dead):
                    if state < 0:
                        break
                    arc = row.get(token)
                    if arc is None:
                        arc = row[token] = self._has_arc(state, token)
                    if arc:
                        break
                reach -= 1
            if reach:
                stack.append((at, state, reach))
                tokens.append(token)
                at, state, reach = at + reach, token, -1
            else:
                dead.add((at, state))
                at, state, reach = stack.pop()
                row = arcs[state]
                tokens.pop()
                reach -= 1
        return tokens

    def _learn(self, piece: str) -> bytes:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
            self.arcs.clear()
        word = "".join(map(self.bytes.__getitem__, piece.encode("utf-8").decode("latin-1")))
        found = self.known[piece] = pack(self.path(word))
        return found

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
            if part in self.special:
                out.append(pack([self.special[part]]))
            elif not part.isascii() and BEYOND_LATIN.search(part):
                pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))
                out += [pack(self.path(word)) for word, _ in pieces]
            else:
                pieces = PIECES.findall(unicodedata.normalize("NFC", part).lower())
                found = list(map(self.known.get, pieces))
                if None in found:
                    found = [f or self._learn(p) for f, p in zip(found, pieces)]
                out += found
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of the tokens, joined by spaces."""
        return " ".join(map(self.label.__getitem__, memoryview(ids).cast("I")))


def _texts(column: pa.Array, size: int) -> Iterator[pa.Array]:
    """Slices of a column that hold about ``size`` bytes, or one row."""
    first, held = 0, 0
    for k, value in enumerate(column):
        held += len(value.as_buffer()) if value.is_valid else 0
        if held >= size:
            yield column.slice(first, k + 1 - first)
            first, held = k + 1, 0
    if first < len(column):
        yield column.slice(first)


def _mapped(df: DataFrame, source: str, made: dict[str, str], automaton: TokenAutomaton, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and, made from ``source``, a column for each item of
    ``made``: its name and the automaton's method, which gets what the one before
    made. All run in one worker, so a task holds the automaton once."""
    shared = df.sparkSession.sparkContext.broadcast(automaton)
    kinds = ["binary" if method == "encode" else "string" for method in made.values()]
    fields = ", ".join([f"_{i} {df.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
                       + [f"_made{i} {kind}" for i, kind in enumerate(kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in _texts(batch.column("_source"), GROUP_CHARS):
                out = batch.slice(first, len(part)).select([f"_{i}" for i in range(len(keep))])
                first += len(part)
                values = part.to_pylist()
                for i, method in enumerate(made.values()):
                    values = list(map(getattr(shared.value, method), values))
                    out = out.append_column(f"_made{i}", pa.array(values, pa.binary() if kinds[i] == "binary" else pa.string()))
                yield out

    empty = F.lit("") if kinds[0] == "binary" else F.lit(b"")
    given = df.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], F.coalesce(source, empty).alias("_source"))
    return given.mapInArrow(run, fields).withColumnsRenamed(
        {f"_{i}": c for i, c in enumerate(keep)} | {f"_made{i}": c for i, c in enumerate(made)})


def encode_texts(docs: DataFrame, automaton: TokenAutomaton, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the encoding of ``text``: ids as packed little-endian
    unsigned 32-bit integers. A null text counts as empty and has no tokens."""
    return _mapped(docs, text, {ids: "encode"}, automaton, [c for c in docs.columns if c != ids])


def decode_ids(docs: DataFrame, automaton: TokenAutomaton, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that packed token ids stand for; null: empty."""
    return _mapped(docs, ids, {text: "decode"}, automaton, [c for c in docs.columns if c != text])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenized(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` without ``text``, with token_ids, n_tokens and the decoded text."""
    automaton = TokenAutomaton.load(vocabulary or default_vocabulary())
    keep = [c for c in docs.columns if c not in ("text", "token_ids", "n_tokens", "decoded")]
    made = _mapped(docs, "text", {"token_ids": "encode", "decoded": "decode"}, automaton, keep)
    return made.select(*keep, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "decoded")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded text."""
    out = tokenized(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
