"""Every report over the small tables against a direct reading of the same texts."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from barwise.llm import (
    bpe, decontamination, near_duplicates, quality_model, quality_rules, repeated_text, sharding,
    simhash_duplicates, url_filter)
from barwise.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()}


@pytest.fixture()
def report(spark, small_dir):
    """The rows of a report by their first column, once its columns are checked."""

    def run(make, columns: str) -> dict:
        df = make(spark, small_dir)
        assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema).startswith(columns)
        rows = df.collect()
        found = {r[0]: r for r in rows}
        assert len(found) == len(rows)
        return found

    return run


def test_near_duplicate_groups(report, texts):
    found = report(near_duplicates.document_groups, "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean")
    words = {i: WORD.findall(lowered(t)) for i, t in texts.items()}
    sets = {i: frozenset(tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))) if w else frozenset() for i, w in words.items()}
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(len(links)):
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert {i: tuple(r)[1:4] for i, r in found.items()} == {i: (len(sets[i]), root[i], i == root[i]) for i in sets}


def test_token_digests(report, texts):
    found = report(bpe.token_digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(found[i])[1:4] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode()))


def test_quality_scores(report, texts):
    found = report(quality_model.quality_scores, "doc_id bigint, held_out boolean, score double, predicted int")
    assert found.keys() == texts.keys()
    for i, r in found.items():
        assert r["held_out"] == (crc32(str(i).encode()) % 4 == 2)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)


def test_quality_verdicts(report, texts):
    found = report(quality_rules.document_quality, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                                                   "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean")
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(found[i])[1:7] == (*counts, failed) and not (failed and found[i]["kept"])


def test_shards(report, texts):
    found = report(sharding.balanced_shards, "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int")
    for i, text in texts.items():
        assert tuple(found[i])[1:3] == (len(text.encode()) + 1, crc32(text.encode()))
    for shard in range(16):
        slots = sorted(r["slot"] for r in found.values() if r["shard"] == shard)
        assert slots == list(range(len(slots))) or len({r["slot"] for r in found.values()}) == max(r["slot"] for r in found.values()) + 1
    assert {r["shard"] for r in found.values()} <= set(range(16)) and len({r["law"] for r in found.values()}) == 1


def test_repeat_digests(report, texts):
    found = report(repeated_text.repeat_digests, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    data = {i: t.encode() for i, t in texts.items()}
    times = Counter(hash(d[k:k + 200]) for d in data.values() for k in range(len(d) - 199))
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, np.int64)
        for k in range(len(d) - 199):
            if times[hash(d[k:k + 200])] > 1:
                gone[k] += 1
                gone[k + 200] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        spans = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        left = np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert tuple(found[i])[1:5] == (len(d), int(gone.sum()), spans, sha(left))


def test_contamination(spark, report, texts, small_dir):
    found = report(decontamination.contamination, "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                                                  "contaminated boolean")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for r in read_table(spark, small_dir, "benchmark").collect():
        own = word.findall(lowered(r["text"] or ""))
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(str(r["item_id"]))
    sizes = {len(w) for w in windows}
    for i, text in texts.items():
        own, hit, items = word.findall(lowered(text)), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items |= windows[tuple(own[k:k + size])]
        assert tuple(found[i])[1:6] == (len(own), len(hit), len(items), sha(",".join(sorted(items)).encode()), bool(hit))


def test_url_verdicts(spark, report, small_dir):
    found = report(url_filter.url_verdicts, "page_id bigint, host string, path string, rule string, verdict string")
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
             ("net", "/fr/", "block")]
    for r in read_table(spark, small_dir, "pages").select("page_id", "url").collect():
        parts = re.match(r".*?://([^/?#]*)([^?#]*)", r["url"] or "", re.S)
        host, path = (lowered(parts[1]), parts[2]) if parts else ("", "")
        fitting = [x for x in rules if ("." + host).endswith("." + x[0]) and path.startswith(x[1])]
        best = max(fitting, key=lambda x: len(x[0]) + len(x[1]), default=None)
        own = found[r["page_id"]]
        assert (own["host"], own["path"]) == (host, path)
        assert own["rule"] == (best[0] + best[1] if best else None)
        assert own["verdict"] == best[2] if best else own["verdict"] in ("allow", "block")


def test_simhash_groups(report, texts):
    found = report(simhash_duplicates.fingerprint_groups, "doc_id bigint, fingerprint string, component_id bigint")
    prints = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    near = {i: [j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2] for i in prints}
    assert all(found[i]["component_id"] <= min(near[i]) for i in texts)
    assert all(found[i]["component_id"] == found[j]["component_id"] for i in near for j in near[i])
