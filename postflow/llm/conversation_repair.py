"""Repair of damaged conversations with the cheapest edits.

A conversation is well formed when its roles read: an optional system turn, then user
and assistant in turn, the assistant last; or when it has no turns at all. Every edit has one letter:

* ``K`` keeps a turn, for nothing;
* ``R`` gives a turn the role user or assistant, for 1;
* ``D`` deletes a turn, for 2; blank and duplicate turns have to go;
* ``I`` inserts a turn without text, for 5.

A truncated turn that stays costs 5 more. A conversation's letters in order are its audit.
Of equally cheap repairs, the one with the least audit wins.

The search goes through a conversation once and keeps the best audit for each of four
states of the role pattern. Audits are chains of linked nodes that share their beginnings,
so a turn adds a few nodes whatever its position. Each node holds a hash of its whole
audit and its ancestors at distances 1, 2, 4, ..., which lead two audits of equal cost to the first
letter where they differ in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.session import ship_library

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: The state that a turn with a role of this initial leads to; a pair that is absent breaks the pattern.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
           (ASSISTANT, "u"): USER}
#: The only state that a turn with an assigned role can lead to, and that role.
ASSIGNED = {START: (USER, "user"), SYSTEM: (USER, "user"), ASSISTANT: (USER, "user"), USER: (ASSISTANT, "assistant")}
LEGAL_PAIRS = {"su", "ua", "au"}

COLUMNS = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, turns array<struct<role:string,text:string>>")


class Node:
    """The last letter of an audit, linked to the audit before it."""

    __slots__ = ("letter", "depth", "hash", "up")
    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self, before: Node | None = None, letter: str = ""):
        self.letter, self.up = letter, []
        self.depth, self.hash = (before.depth + 1, (before.hash * self.BASE + ord(letter)) % self.MODULUS
                                 ) if before else (0, 0)
        while before:  # the ancestor twice as far away is as far again from the last one found
            self.up.append(before)
            k = len(self.up) - 1
            before = before.up[k] if k < len(before.up) else None

    def at(self, depth: int) -> Node:
        """The ancestor whose audit has ``depth`` letters."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def audit(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def precedes(a: Node, b: Node) -> bool:
    """Whether the audit of ``a`` comes before that of ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x.hash != y.hash:
        for k in reversed(range(len(x.up))):
            if k < len(x.up) and x.up[k].hash != y.up[k].hash:
                x, y = x.up[k], y.up[k]
    # Equal hashes only suggest that what lies before is equal, so letters decide there too.
    first, p, q = (x, y), x, y
    while p is not q:
        if p.letter != q.letter:
            first = p, q
        p, q = p.up[0], q.up[0]
    if first[0].letter != first[1].letter:
        return first[0].letter < first[1].letter
    return a.depth < b.depth


def _offer(best: dict, state: int, cost: int, before: Node, letter: str) -> None:
    held = best.get(state)
    if held is None or cost < held[0]:
        best[state] = cost, Node(before, letter)
    elif cost == held[0] and precedes(node := Node(before, letter), held[1]):
        best[state] = cost, node


def _with_inserts(best: dict) -> dict:
    for state in (START, SYSTEM, ASSISTANT, USER):  # the user state last, since others lead to it
        if state in best:
            cost, node = best[state]
            _offer(best, ASSIGNED[state][0], cost + INSERT, node, "I")
    return best


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit of the best repair of turns given as (initial of the role, fault)."""
    best = _with_inserts({START: (0, Node())}) if turns else {START: (0, Node())}
    for initial, fault in turns:
        after: dict = {}
        for state, (cost, node) in best.items():
            _offer(after, state, cost + DELETE, node, "D")
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (TRUNCATED if fault else 0)
            if (state, initial) in FOLLOWS:
                _offer(after, FOLLOWS[state, initial], stays, node, "K")
            _offer(after, ASSIGNED[state][0], stays + REROLE, node, "R")
        best = _with_inserts(after)
    ends = [best[s] for s in (START, ASSISTANT) if s in best]
    cost, node = ends[0]
    for other in ends[1:]:
        if other[0] < cost or other[0] == cost and precedes(other[1], node):
            cost, node = other
    return cost, node.audit()


def apply(audit: str, turns: list[tuple[str | None, str | None]]) -> list[dict]:
    """The turns, given as (role, text), that an audit's edits leave."""
    out, state, rest = [], START, iter(turns)
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter == "K":
            state = FOLLOWS[state, role[0]]
        else:
            state, role = ASSIGNED[state]
        out.append({"role": role, "text": text})
    return out


def fault(text: str | None, seen: bool) -> str | None:
    """The first fault of a turn: ``blank``, ``duplicate``, ``truncated`` or None."""
    text = (text or "").rstrip(BLANKS)
    if not text:
        return "blank"
    return "duplicate" if seen else None if text[-1] in SENTENCE_ENDS else "truncated"


def repair(rows: list[tuple]) -> dict:
    """The output columns for one conversation's rows ``(turn, role, text, seen)``, in order."""
    numbers = {r[0] for r in rows} - {None}
    initials = [(r[1] or "")[:1] for r in rows]
    faults = [fault(r[2], r[3]) for r in rows]
    cost, audit = cheapest(list(zip(initials, faults)))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": faults.count("blank"), "duplicate": faults.count("duplicate"),
            "truncated": faults.count("truncated"),
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "turns": apply(audit, [r[1:3] for r in rows])}


def repaired(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Rows are taken by ``turn``,
    nulls first, and rows of one turn by role and text. A null or empty text is blank, a null or empty role fits
    nowhere and is replaced or deleted, and a null ``conv_id`` is a conversation of its own. ``gaps`` counts the
    turn numbers missing between the least and the greatest; ``illegal`` counts
    neighbours whose roles may not follow each other. Without rows there is no output.

    Conversations are spread by their id and read in order, one at a time. As a
    conversation is one row of the result, it has to fit into a worker's memory.
    """
    ship_library(turns.sparkSession)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .withColumn("copy", F.row_number().over(same))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"))
    kind = turns.select("conv_id").schema["conv_id"].dataType.simpleString()
    out = turns.sparkSession.createDataFrame([], f"conv_id {kind}, {COLUMNS}").schema

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, key = [], None
        for batch in batches:
            for conv_id, turn, role, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if held and conv_id != key:
                    yield key, held
                    held = []
                key = conv_id
                held.append((turn, role, text, copy > 1))
        if held:
            yield key, held

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        schema, done, n_turns = to_arrow_schema(out), [], 0
        for key, held in conversations(batches):
            done.append({"conv_id": key} | repair(held))
            n_turns += len(held)
            if n_turns >= 5000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, n_turns = [], 0
        yield pa.RecordBatch.from_pylist(done, schema)

    return rows.mapInArrow(repair_all, out)
