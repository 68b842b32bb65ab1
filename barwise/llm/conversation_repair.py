"""Repair of damaged conversations by the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an
assistant turn. Turns that are blank or repeat an earlier one must go; others may
be kept, given another role or deleted, and empty turns may be inserted. The edits
of a conversation form a lattice, from before its first turn to behind its last,
whose arcs carry whole-number costs.

The cheapest way through is found by an auction: every node has a price, never
above the cost from there to the end. A path grows along arcs that its prices
allow; where none does, the last node's price rises and the path steps back. The
end prices show which arcs lie on a cheapest way, so that of all those ways the
first in alphabetical order of its edits can be followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import compute_partitions

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
#: What a kept or reassigned turn costs more if its end is missing.
TRUNCATED_COST = 3
FAULTS = ("", "blank", "duplicate", "truncated")
ROLES = ("user", "assistant")

#: States of the conversation so far: nothing yet, after the system turn, after a
#: user's turn, after an assistant's. It may end in the first and the last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_INSERTED = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Rows of the lattice between two places where all prices are made final.
STRETCH = 8

_WHITE = r"[\x20\x09-\x0D]"


def _arcs(initial: str, fault: str) -> list[list[tuple[str, int, int, int]]]:
    """Per state, ``(edit, turns used, next state, cost)`` in alphabetical order."""
    made = []
    for state in range(4):
        kept = {"s": SYSTEM if state == EMPTY else None, "u": USER if state != USER else None,
                "a": ASSISTANT if state == USER else None}.get(initial)
        own = [("D", 1, state, COSTS["D"]), ("I", 0, _INSERTED[state], COSTS["I"])]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED_COST if fault == "truncated" else 0
            if kept is not None:
                own.append(("K", 1, kept, COSTS["K"] + more))
            own.append(("R", 1, _INSERTED[state], COSTS["R"] + more))
        made.append(own)
    return made


_ARCS = {(initial, fault): _arcs(initial, fault) for initial in ("s", "u", "a", "") for fault in FAULTS}
_LAST = [[("I", 0, _INSERTED[state], COSTS["I"])] for state in range(4)]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost and the first of the cheapest edits, one letter each, for
    turns given as ``(initial of the role, fault)``."""
    arcs = [_ARCS[initial if initial in ("s", "u", "a") else "", fault] for initial, fault in turns]
    # What a turn costs at least, whatever stands around it.
    least = [min(a[3] for state in row for a in state if a[1]) for row in arcs]
    arcs.append(_LAST)
    end = 4 * len(turns)
    prices = [0] * (end + 4)
    final = {end + EMPTY, end + ASSISTANT}

    def settle(origin: int) -> None:
        """Auction until the price of ``origin`` is the cost from there to the end."""
        path = [origin]
        while path[-1] not in final:
            node = path[-1]
            turn = node & ~3
            best, target = min((cost + prices[(to := turn + 4 * used + state)], to)
                               for _, used, state, cost in arcs[node >> 2][node & 3])
            if prices[node] < best:
                prices[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(target)
        final.update(path)

    last = len(turns)
    while last:
        # A stretch starts from the final prices behind it, so the auction only
        # has to find what the turns of this stretch cost more than the least.
        first = max(0, last - STRETCH)
        behind = min(prices[4 * last:4 * last + 4])
        for turn, price in zip(range(last - 1, first - 1, -1), accumulate(reversed(least[first:last]), initial=behind)):
            prices[4 * turn:4 * turn + 4] = [price + least[turn]] * 4
        for state in range(4):
            settle(4 * first + state)
        last = first
    node, edits = EMPTY, []
    while node not in (end + EMPTY, end + ASSISTANT):
        for edit, used, state, cost in arcs[node >> 2][node & 3]:
            target = (node & ~3) + 4 * used + state
            if prices[node] == cost + prices[target]:
                settle(target)
                if prices[node] == cost + prices[target]:
                    break
        edits.append(edit)
        node = target
    return prices[EMPTY], "".join(edits)


_OUTLINE, _TEXTS = 0, 1


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns with their edits. Each conversation comes as an outline of all its
    turns first and then once more with the texts, so that no text is held."""
    outline: list[tuple[str, str]] = []
    seen: set[tuple] = set()
    plan: Iterator[str] = iter("")
    conversation, state, place, turn_at = object(), EMPTY, 0, 0
    made: list[tuple] = []

    def add(edit: str, conv, turn, fault: str, given, text) -> None:
        nonlocal state, place
        role = given
        if edit in "IR":
            state = _INSERTED[state]
            role = ROLES[state - USER]
        elif edit == "K":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[given[0]]
        made.append((conv, place, edit, turn, fault, given, role, text))
        place += 1

    def rest() -> None:
        """Turns to insert after the last one."""
        for edit in plan:
            add(edit, conversation, None, "", None, "")

    for batch in batches:
        schema = batch.schema
        for conv, part, turn, role, digest, fault, text in _columns(
                batch, "conv_id", "part", "turn", "role", "digest", "fault", "text"):
            if part == _OUTLINE:
                if turn_at or conv != conversation:
                    rest()
                    conversation, outline, seen, turn_at = conv, [], set(), 0
                if fault != "blank" and (role, digest) in seen:
                    fault = "duplicate"
                seen.add((role, digest))
                outline.append((role[:1], fault))
                continue
            if turn_at == 0:
                plan, state, place, seen = iter(cheapest_edits(outline)[1]), EMPTY, 0, set()
            for edit in plan:
                if edit != "I":
                    break
                add(edit, conv, None, "", None, "")
            add(edit, conv, turn, outline[turn_at][1], role, text)
            turn_at += 1
        yield _batch(made, schema)
        made.clear()
    rest()
    if made:
        yield _batch(made, schema)


_EDITED = "place long, edit string, turn long, fault string, given_role string, role string, text string"


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    types = [schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4]
    columns = zip(*rows) if rows else [[]] * len(types)
    names = ["conv_id", *[part.split(" ")[0] for part in _EDITED.split(", ")]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation a sound structure.

    Takes conv_id, turn, role and text; other columns are left out. Per turn and
    per inserted turn one row: conv_id, place (from 0), edit (K kept, R other
    role, D deleted, I inserted), turn, fault (blank, duplicate, truncated or
    empty), given_role, role and text. Rows without edit D are the repaired
    conversation.

    Turns are taken by number, those without one first; turns with one number by
    role and then in a fixed order. A null role or text counts as one space. Rows
    without a conv_id form one conversation. An empty table gives no rows. The
    rows of a conversation come together and in order. One task handles it, and
    holds some bytes for each of its turns, but never their texts.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    last = F.regexp_extract(text, rf"([^\x20\x09-\x0D]){_WHITE}*\z", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
                                F.unhex(F.md5(text.cast("binary"))).alias("digest"), fault.alias("fault"), text.alias("text"))
    parts = F.array(F.struct(F.lit(_OUTLINE).alias("part"), F.lit(None).cast("string").alias("text")),
                    F.struct(F.lit(_TEXTS).alias("part"), F.col("text")))
    rows = rows.withColumn("each", F.explode(parts)).select("conv_id", "each.part", "turn", "role", "digest", "fault", "each.text")
    ordered = (rows.repartition(compute_partitions(rows.sparkSession), "conv_id")
               .sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "digest"))
    return ordered.mapInArrow(_edited, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, {_EDITED}")


class _Report:
    """What is counted over the rows of one conversation."""

    def __init__(self) -> None:
        self.turns: set[int] = set()
        self.count = dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = 0
        self.before: str | None = None
        self.edits: list[str] = []
        self.text = sha256()
        self.kept = 0

    def add(self, edit: str, turn: int | None, fault: str, given: str | None, role: str, text: str) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if given is not None:
            self.count[fault] += 1
            if turn is not None:
                self.turns.add(turn)
            if self.before is not None:
                self.illegal += self.before + given[:1] not in ("su", "ua", "au")
            self.before = given[:1]
        if edit != "D":
            self.text.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = max(self.turns) - min(self.turns) + 1 - len(self.turns) if self.turns else 0
        return (gaps, self.count["blank"], self.count["duplicate"], self.count["truncated"], self.illegal, self.cost,
                "".join(self.edits), self.text.hexdigest())


_REPORTED = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
             "repaired_sha256 string")


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair`` returned, which must be given
    as it came: missing turn numbers (gaps), turns by fault, neighbours whose
    roles do not follow each other (illegal), the edits' cost, their letters
    (audit) and the SHA-256 of the repaired ``role:text`` lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, conversation = None, None
        for batch in batches:
            done = []
            for conv, place, *row in _columns(batch, "conv_id", "place", "edit", "turn", "fault", "given_role", "role", "text"):
                if place == 0:
                    if report:
                        done.append((conversation, *report.row()))
                    report, conversation = _Report(), conv
                report.add(*row)
            kind = batch.schema.field("conv_id").type
            yield _reports(done, kind)
        if report:
            yield _reports([(conversation, *report.row())], kind)

    return repaired.mapInArrow(run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {_REPORTED}")


def _reports(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    columns = zip(*rows) if rows else [[]] * len(types)
    names = ["conv_id", *[part.split(" ")[0] for part in _REPORTED.split(", ")]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
