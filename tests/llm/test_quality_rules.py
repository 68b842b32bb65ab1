"""Text counts against plain Python, and the cascade's verdicts."""

from __future__ import annotations

import re
from collections import Counter

from barwise.llm.quality_rules import RULES, judge, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    None, "", " \n\t ", "one", "a b a b a b a b", "line one\nline one\n\nline one \n line two", "# * $ %x & | < > é€𝄞",
    "\x0b\x0ca\x1fb c d", "x " * 300, "same words here\r\nsame words here\r\n",
]


def counted(text: str | None) -> dict[str, object]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def test_counts_equal_those_of_plain_python(documents, prose):
    texts = ODD + [prose(60), prose(49), prose(50), (prose(20) + "\n") * 4 + prose(300), prose(5000)]
    for row in judge(documents(list(enumerate(texts)))).collect():
        expected = counted(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected, texts[row["doc_id"]]
        assert not (row["kept"] and row["base_failed"])


def test_each_rule_rejects_its_case_and_prose_stays(documents, prose):
    cases = {
        "clean": ". ".join(prose(12).capitalize() for _ in range(20)),
        "many_symbols": " ".join(f"{w} #" for w in prose(100).split()),
        "odd_word_length": " ".join(f"w{k:025d}x" for k in range(60)),
        "shouting": prose(100).upper(),
        "one_word": " ".join(f"{w} spam" for w in prose(100).split()),
    }
    rows = judge(documents(list(enumerate(cases.values())))).collect()
    kept = {name: row["kept"] for name, row in zip(cases, sorted(rows, key=lambda r: r["doc_id"]))}
    assert kept == {name: name == "clean" for name in cases}


def test_the_order_of_rules_does_not_change_the_result(documents, prose):
    rows = [(k, prose(60 + k) + (" #" * k)) for k in range(40)]
    results = [{r["doc_id"]: r["kept"] for r in judge(documents(rows), rules).collect()}
               for rules in (RULES, dict(reversed(RULES.items())))]
    one_by_one = [{r["doc_id"] for r in judge(documents(rows), {name: rule}).collect() if r["kept"]}
                  for name, rule in RULES.items()]
    assert results[0] == results[1]
    assert {k for k, kept in results[0].items() if kept} == set.intersection(*one_by_one)


def test_good_documents_keep_their_columns(documents, prose):
    docs = documents([(1, prose(100)), (2, None), (None, prose(100)), (1, prose(100)), (3, "short")])
    kept = keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 1, None]
    assert keep_good(documents([])).count() == 0
