import random

import numpy as np

from postflow.llm.word_runs import collapse, find_runs, with_runs


def plain_runs(words):
    """Every stretch whose smallest period is short enough and that no neighbour continues."""
    n, out = len(words), []
    for start in range(n):
        for end in range(start + 6, n + 1):
            part = words[start:end]
            period = next(q for q in range(1, len(part) + 1) if part[q:] == part[:len(part) - q])
            if (len(part) >= 4 * period and (start == 0 or words[start - 1] != words[start - 1 + period])
                    and (end == n or words[end] != words[end - period])):
                out.append((start, len(part), period))
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_equal_to_every_stretch():
    draw = random.Random(1)
    for _ in range(1500):
        words = []
        while len(words) < draw.randint(0, 34):
            words += draw.choices(range(draw.choice([1, 2, 3, 9])), k=draw.randint(1, 4)) * draw.randint(1, 7)
        words = words[:40]
        assert find_runs(np.array(words, np.int64)) == plain_runs(words), words


def test_collapse_keeps_the_first_period():
    runs, text = collapse("so ha ha\tha ha\nha  ha ha end of it")
    assert (runs, text) == ([(1, 7, 1)], "so ha end of it")
    assert collapse("a b a b a b a") == ([], "a b a b a b a")
    assert collapse("a b a b a b a b") == ([(0, 8, 2)], "a b")
    assert collapse(None) == collapse(" \n") == ([], "")


def test_very_long_texts():
    words = [f"w{i}" for i in range(50_000)]
    runs, text = collapse(" ".join(words * 5))
    assert (runs, text) == ([(0, 250_000, 50_000)], " ".join(words))
    assert collapse("na " * 300_000) == ([(0, 300_000, 1)], "na")


def test_columns(spark):
    rows = [(1, "x y " * 5, "old"), (2, None, "old"), (3, "", None), (1, "x y " * 5, "old")]
    df = spark.createDataFrame(rows, "id bigint, text string, Runs string")
    out = with_runs(df)
    assert out.columns == ["id", "text", "runs", "collapsed_text"]
    assert sorted((r.id, [tuple(x) for x in r.runs], r.collapsed_text) for r in out.collect()) == [
        (1, [(0, 10, 2)], "x y"), (1, [(0, 10, 2)], "x y"), (2, [], ""), (3, [], "")]
    assert with_runs(df.limit(0)).count() == 0
