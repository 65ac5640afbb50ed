"""All turns here are made up."""

import itertools
import random
import re
from functools import cache

from postflow.llm import conversation_repair as cr


def plain(turns):
    """The least (cost, audit) over all edits, from the last turn backwards, with at most four inserts."""
    @cache
    def best(i, roles, inserts):
        found = []
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((0, ""))
        else:
            initial, fault = turns[i]
            options = [(2, "D", "")]
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                options += [(more, "K", initial or "?"), (1 + more, "R", "u"), (1 + more, "R", "a")]
            for cost, letter, role in options:
                rest = best(i + 1, roles + role, inserts)
                if rest:
                    found.append((cost + rest[0], letter + rest[1]))
        if inserts:
            for role in "ua":
                rest = best(i, roles + role, inserts - 1)
                if rest:
                    found.append((5 + rest[0], "I" + rest[1]))
        return min(found, default=None)
    return best(0, "", 4 if len(turns) < 5 else 2)


def test_cheapest_equals_all_edits():
    for n in range(3):
        for turns in itertools.product(itertools.product("sua", [None, "blank", "truncated"]), repeat=n):
            assert cr.cheapest(list(turns)) == plain(turns)
    draw = random.Random(3)
    for _ in range(150):
        turns = tuple((draw.choice(["s", "u", "a", "u", "a", "x", ""]),
                       draw.choice([None, None, None, "truncated", "duplicate"])) for _ in range(draw.randint(3, 6)))
        assert cr.cheapest(list(turns)) == plain(turns), turns


def test_colliding_hashes_do_not_change_the_order(monkeypatch):
    monkeypatch.setattr(cr.Node, "MODULUS", 3)
    draw, root = random.Random(4), cr.Node()
    for _ in range(500):
        words = ["".join(draw.choices("DK", k=draw.randint(0, 9))) for _ in range(2)]
        ends = []
        for word in words:
            node = root
            for letter in word:
                node = cr.Node(node, letter)
            ends.append(node)
        assert [n.audit() for n in ends] == words
        assert cr.precedes(*ends) == (words[0] < words[1])


def test_a_long_conversation():
    turns = [("u", None), ("a", None)] * 20_000
    assert cr.cheapest(turns) == (0, "K" * 40_000)


def test_repaired_rows(spark):
    rows = [
        (1, 0, "user", "Hi there.", 1), (1, 1, "assistant", "Hello!", 1),
        (2, 0, "user", "Hi.", 1), (2, 1, "user", "Hi.", 1), (2, 4, "user", "Ok?", 1),
        (3, None, None, None, 1), (3, None, "", " \n", 1),
        (4, 2, "user", "cut off", 1), (4, 2, "assistant", "Yes.", 1),
        (None, 0, "system", "Be kind.", 1), (None, 1, "assistant", "Sure.", 1),
        (5, 7, "user", "Long. " * 100_000, 1), (5, 8, "assistant", "Short.", 1)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int")
    got = {r.conv_id: r for r in cr.repaired(df).collect()}
    assert len(got) == 6
    assert (got[1].cost, got[1].audit, got[1].illegal) == (0, "KK", 0)
    r = got[2]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 0, 1, 0, 2, 3, "KDR")
    assert [tuple(t) for t in r.turns] == [("user", "Hi."), ("assistant", "Ok?")]
    assert (got[3].gaps, got[3].blank, got[3].audit, got[3].turns) == (0, 2, "DD", [])
    assert (got[4].truncated, got[4].audit, got[4].cost) == (1, "DD", 4)  # by role, the answer comes first
    assert (got[None].illegal, got[None].cost, got[None].audit) == (1, 1, "RK")
    assert got[5].turns[0].text == "Long. " * 100_000
    assert cr.repaired(df.limit(0)).count() == 0
