import os
import random

from pyspark.sql import functions as F

from postflow.llm import line_dedup
from postflow.llm.line_dedup import without_repeated_lines
from postflow.session import shared_dir

A = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river bank"
B = "a completely different sentence about cooking rice with saffron, onions and slowly roasted almonds for many guests"


def run(spark, rows):
    df = spark.createDataFrame(rows, "doc_id bigint, text string, n_removed_lines string, line string")
    out = without_repeated_lines(df)
    assert sorted(out.columns) == sorted(df.columns)
    return sorted(((r.doc_id, r.text, r.n_removed_lines) for r in out.collect()), key=str)


def rows(*pairs):
    return [(k, t, "own", "own") for k, t in pairs]


def test_equal_and_similar_lines_stay_once(spark):
    near = A.replace("seven", "eight")
    chain = near.replace("watch", "stare")
    got = run(spark, rows((3, f"{B}\n\nEnd.\n{near}"), (1, f"{A}\nEnd.\n{A}"), (2, chain.upper()), (4, "End."), (5, None), (6, "")))
    assert got == sorted([(3, f"{B}\n\nEnd.", 1), (1, f"{A}\nEnd.", 1), (2, "", 1), (4, "End.", 0), (5, None, 0), (6, "", 0)],
                         key=str)


def test_repeated_rows_and_null_keys(spark):
    got = run(spark, rows((1, A), (1, A), (None, A), (None, B), (7, "x y z " * 30_000)))
    assert got == sorted([(1, A, 0), (1, A, 0), (None, "", 1), (None, B, 0), (7, "x y z " * 30_000, 0)], key=str)


def test_scripts_without_spaces_and_empty_table(spark):
    text = "".join(chr(0x4E00 + 7 * i) for i in range(90))
    got = run(spark, rows((1, text), (2, text[:40] + "x" + text[41:]), (3, "Unbroken"), (4, "Unbroken")))
    assert got == [(1, text, 0), (2, "", 1), (3, "Unbroken", 0), (4, "Unbroken", 0)]
    assert run(spark, []) == []


def test_every_near_copy_in_a_large_group_is_found(spark):
    words = B.split() + A.split()
    copies = [" ".join(words[:i] + [f"w{i}"] + words[i + 1:]) for i in range(len(words))]
    got = run(spark, rows(*enumerate(copies)))
    assert [k for k, t, _ in got if t] == [0]


def test_lines_that_differ_after_the_start_of_a_long_word_stay(spark):
    line = "Download the report from https://data.example/{}.pdf today please"
    first, second = line.format("2023/a"), line.format("2024/b")
    assert run(spark, rows((1, first), (2, second))) == [(1, first, 0), (2, second, 0)]


def test_near_copies_unlike_the_smallest_line_of_their_group_are_found(spark):
    names = ["".join(chr(97 + (i * i + k * i + k) % 26) for i in range(40)) for k in range(6)]
    lines = [f"Read the notes at https://data.example/{name}/{part} before Monday" for name in names for part in "ab"]
    got = run(spark, rows(*enumerate(lines)))
    assert [k for k, t, _ in sorted(got) if t] == [0, 2, 4, 6, 8, 10]


def test_callers_choose_the_shortest_line_that_takes_part(spark):
    df = spark.createDataFrame([(1, "Read more\n\nEnd."), (2, "End.\nRead more\nOnce")], "doc_id bigint, text string")
    assert [r.text for r in without_repeated_lines(df, min_words=2).orderBy("doc_id").collect()] == [
        "Read more\n\nEnd.", "End.\nOnce"]
    assert [r.text for r in without_repeated_lines(df, min_words=0).orderBy("doc_id").collect()] == [
        "Read more\n\nEnd.", "Once"]


def test_links_agree_with_a_comparison_of_all_lines(spark):
    """At least nine in ten of the lines that an all-pairs search joins to an earlier one are found."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(300)]
    lines = []
    for _ in range(40):
        base = rng.choices(words, k=20)
        for _ in range(4):
            copy = list(base)
            for i in rng.sample(range(20), rng.choice([0, 1, 1, 2, 4])):
                copy[i] = rng.choice(words)
            lines.append(" ".join(copy))
    sets = [{line[i:i + 8] for i in range(len(line))} for line in lines]
    root = list(range(len(lines)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    repeated = {i for i in range(len(lines)) if find(i) != i}
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    removed = {r.doc_id for r in without_repeated_lines(df).where("n_removed_lines > 0").collect()}
    assert len(repeated) > 30
    assert removed <= repeated and len(removed) >= 0.9 * len(repeated)


def test_signatures_and_shingles_are_not_left_on_disk(spark):
    folder = os.path.join(shared_dir(spark), "postflow", "llm")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert len(run(spark, rows((1, A), (2, A.replace("seven", "eight")), (3, B)))) == 3
    left = {c for name in set(os.listdir(folder)) - before for c in spark.read.parquet(os.path.join(folder, name)).columns}
    assert "owner" in left and not left & {"keys", "set", "at"}


def test_lines_that_repeat_one_common_word_share_no_signature(spark):
    words = B.replace(",", "").split()
    lines = [("the " * 9 + " ".join(words[i:i + 5]), i) for i in (0, 6, 12)]
    df = spark.createDataFrame(lines, "line string, doc int").withColumn("hash", F.xxhash64("line"))
    keys = [k for r in line_dedup._band_keys(df).collect() for k in r["keys"] if k is not None]
    assert len(keys) > 3 and len(set(keys)) == len(keys)


def test_few_pairs_of_a_large_group_are_compared_by_their_shingles(spark, monkeypatch):
    """Lines around one shared passage meet in its signatures, but their sketches tell them apart."""
    rng = random.Random(3)
    own = [" ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(12)) for _ in range(60)]
    lines = [f"{o} {A}" for o in own] + [f"{own[0]} {A}s"]
    compared = []
    similar = line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, sets: compared.append(pairs.count()) or similar(pairs, sets))
    got = run(spark, rows(*enumerate(lines)))
    assert [k for k, t, _ in got if not t] == [60]
    assert 1 <= sum(compared) < len(lines)


def test_shingles_are_stored_only_for_lines_that_are_compared(spark, monkeypatch):
    lines = spark.createDataFrame([(1, A), (2, A + "s"), (3, B), (4, B + "s")], "hash bigint, line string")
    counts, stored = [], line_dedup.stored

    def counted(df):
        table = stored(df)
        if "set" in table.columns:
            counts.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    pairs = stored(spark.createDataFrame([(1, 2), (1, 1)], "a bigint, b bigint").where("a < b"))
    assert [tuple(r) for r in line_dedup._similar(pairs, lines).collect()] == [(1, 2)]
    assert counts == [2]
