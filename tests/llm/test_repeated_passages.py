import os
import random

import numpy as np
import pytest

from postflow.llm import repeated_passages
from postflow.llm.repeated_passages import LAST, first_documents, merge, without_repeated_passages
from postflow.session import shared_dir


def plain(rows):
    """``removed, kept`` of every row by looking up all windows."""
    first, out = {}, []
    rows = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in rows:
        for at in range(len(text) - 49):
            window = text[at:at + 50]
            first[window] = min(i, first.get(window, i))
    for i, text in rows:
        gone = bytearray(len(text) + 2)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at + 1:at + 51] = b"\1" * 50
        turns = [at for at in range(len(text) + 1) if gone[at] != gone[at + 1]]
        out.append((i, list(zip(turns[::2], turns[1::2])), bytes(c for c, g in zip(text, gone[1:]) if not g)))
    return out


def made_rows():
    draw = random.Random(2)

    def words(n):
        return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(n))

    shared = [words(n) for n in (9, 11, 12, 20, 60, 200)]
    rows = [(900, None), (901, ""), (902, "short"), (None, shared[4]), (None, shared[4]), (903, "a" * 300),
            (904, "b" + "a" * 120 + "b"), (905, "ab" * 200), (906, "x" + "ab" * 40), (907, shared[5]), (907, shared[5] + "!")]
    for i in range(60):
        parts = [draw.choice(shared) if draw.random() < 0.5 else words(draw.randint(1, 40)) for _ in range(4)]
        rows.append((i, " ".join(parts)))
        if i % 7 == 0:
            rows.append((i + 100, rows[-1][1]))
    return rows


@pytest.mark.parametrize("group_bytes", [1 << 23, 4000, 150])
def test_equals_looking_up_all_windows(spark, group_bytes):
    rows = made_rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, Kept string")
    out = without_repeated_passages(df, group_bytes=group_bytes)
    assert out.columns == ["doc_id", "text", "removed", "kept"]
    got = [(LAST if r.doc_id is None else r.doc_id, [tuple(s) for s in r.removed], bytes(r.kept)) for r in out.collect()]
    assert sorted(got) == sorted(plain(rows))


def test_merged_shards_find_all_repeated_windows():
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab", k=40)) * 3 + "".join(draw.choices("ab", k=60)) for _ in range(6)]
    texts = [t.encode() for t in texts + texts[:3] + [texts[0][20:90], "b" * 70]]
    for shard_bytes in (1, 500, 1 << 20):
        place, block = merge(texts, shard_bytes)
        whole, edges = b"".join(texts), np.cumsum([0] + [len(t) for t in texts])
        windows = {}
        for a, b in zip(edges, edges[1:]):
            for at in range(a, b - 49):
                windows.setdefault(whole[at:at + 50], []).append(at)
        found = {}
        for at, b in zip(place.tolist(), block.tolist()):
            found.setdefault(b, []).append(at)
        assert sorted(map(sorted, found.values())) == sorted(v for v in windows.values() if len(v) > 1)


def test_stretches():
    a, b = b"x" * 10 + b"0123456789" * 5, b"0123456789" * 5 + b"y" * 5
    assert first_documents([a, b], np.array([7, 3])) == [
        [{"start": 0, "end": 10, "first": 7}, {"start": 10, "end": 11, "first": 3}], [{"start": 0, "end": 6, "first": 3}]]


def test_no_rows(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_passages_are_not_left_on_disk(spark):
    folder = os.path.join(shared_dir(spark), "postflow", "llm")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    df = spark.createDataFrame(made_rows(), "doc_id bigint, text string")
    assert without_repeated_passages(df).count() == len(made_rows())
    left = [spark.read.parquet(os.path.join(folder, name)).columns for name in set(os.listdir(folder)) - before]
    assert sorted(left) == [["anchor"], ["id", "spans"]]


def test_anchors_are_done_before_texts_are_shuffled(spark, monkeypatch):
    """The shuffle files of a stored table go when it is written, so those of anchors and passages never lie side by side."""
    written, stored = [], repeated_passages.stored
    monkeypatch.setattr(repeated_passages, "stored", lambda df, *how: written.append(df.columns) or stored(df, *how))
    df = spark.createDataFrame(made_rows(), "doc_id bigint, text string")
    assert without_repeated_passages(df).count() == len(made_rows())
    assert written[:2] == [["id", "anchors"], ["id", "start", "anchor", "passage"]]
