"""Repaired conversations against the cheapest of all edits. All turns and roles
here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from functools import lru_cache

import pytest

from barwise.llm import conversation_repair
from barwise.llm.conversation_repair import cheapest_edits, repair, repair_report


def best_by_search(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least (cost, edits), from the last turn backwards over all role sequences."""

    @lru_cache(maxsize=None)
    def rest(k: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if k == len(turns) and last in "-a" else []
        follower = "a" if last == "u" else "u"
        if inserted < 2:
            cost, edits = rest(k, follower, inserted + 1)
            found.append((cost + 3, "I" + edits))
        if k < len(turns):
            role, fault = turns[k]
            cost, edits = rest(k + 1, last, 0)
            found.append((cost + 4, "D" + edits))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                if role == follower or role == "s" and last == "-":
                    cost, edits = rest(k + 1, role, 0)
                    found.append((cost + more, "K" + edits))
                cost, edits = rest(k + 1, follower, 0)
                found.append((cost + 3 + more, "R" + edits))
        return min(found) if found else (10 ** 9, "")

    return rest(0, "-", 0)


@pytest.mark.parametrize("stretch", [1, 3, 8])
def test_edits_are_the_first_of_the_cheapest(stretch, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(1500):
        turns = [(rng.choice("suuuaaat"), rng.choice(("", "", "", "", *conversation_repair.FAULTS)))
                 for _ in range(rng.randrange(12))]
        assert cheapest_edits(turns) == best_by_search(turns), turns


def test_a_long_conversation_takes_time_in_proportion():
    turns = [(random.Random(k).choice("ua"), "") for k in range(60_000)]
    cost, edits = cheapest_edits(turns)
    assert len(edits) >= 60_000 and cost == 3 * sum(e in "RI" for e in edits) + 4 * edits.count("D")


def report_by_hand(rows: list[tuple]) -> tuple:
    rows = sorted(((turn, role or " ", text or " ") for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    seen, outline = set(), []
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else ""
        seen.add((role, text))
        outline.append((role[:1], fault))
    cost, edits = best_by_search(outline)
    left, lines = iter(rows), []
    for edit in edits:
        _, role, text = next(left) if edit != "I" else (None, "", "")
        if edit in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    turns = {r[0] for r in rows if r[0] is not None}
    initials = [r[1][:1] for r in rows]
    faults = [fault for _, fault in outline]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, edits, sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_those_made_by_hand(spark):
    rng = random.Random(9)
    texts = ["Hello.", "Why?", "No end", "", " \n\t", None, "Ünï!\n ", "Done. \x0b", "x" * 100_000 + "."]
    rows = []
    for conv in [*range(60), None]:
        for turn in rng.sample(range(20), rng.randrange(1, 9)):
            rows.append((conv, turn, rng.choice(("user", "assistant", "user", "assistant", "system", "tool", None)),
                         f"{turn} {rng.choice(texts)}" if rng.random() < 0.6 else rng.choice(texts)))
    rows += [(3, None, "user", "First."), (70, None, None, None), (71, 5, "assistant", "Alone."), (3, 30, "user", "First.")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "conv_id long, turn long, role string, text string, fault string, place int")
    found = {r[0]: tuple(r)[1:] for r in repair_report(repair(table)).collect()}
    expected = {conv: report_by_hand([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert found == expected


def test_repaired_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes."), (1, 3, "user", "So?")],
                                  "conv_id int, turn int, role string, text string")
    found = [(r["edit"], r["turn"], r["fault"], r["role"], r["text"]) for r in repair(table).orderBy("place").collect()]
    assert found == [("K", 0, "", "user", "Hi."), ("D", 1, "duplicate", "user", "Hi."), ("K", 2, "", "assistant", "Yes."),
                     ("K", 3, "", "user", "So?"), ("I", None, "", "assistant", "")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair(empty)).count() == 0
