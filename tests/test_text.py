"""Cleaning, token and hashtag expressions on literal cases."""

import pytest
from pyspark.sql import functions as F

from postflow.functions import text as tx

# Input, the original cleaner's output, and standard cleaning.
CLEANING_CASES = [
    ("RT @alice: Great day! http://t.co/x1 #Spark", "  Great day   ", "Great day"),
    ("nice link", "ce ", "nice link"),
    ("see bit.ly/y2 [link]", "see  ", "see"),
    ("tâche 42", "t che ", "tâche"),
    ("#harcèlement", "èlement", ""),
    ("#stop_hate", " hate", ""),
    ("a\nb", "ab", "a b"),
    ("a\\b", "a\\b", "a b"),
    ("x😀日本🤣", "x🤣", "x 日本"),
    ("@a bob@site.org", " a bob org", "bob org"),
    ("isn't good", "sn t good", "isn t good"),
    ("", "", ""),
    (None, None, None),
]


def test_cleaning_modes(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING_CASES], "t string")
    got = df.select(tx.clean_compat("t").alias("c"), tx.clean_standard("t").alias("s")).collect()
    assert [(r.c, r.s) for r in got] == [(c[1], c[2]) for c in CLEANING_CASES]


def test_standard_cleaning_is_idempotent_and_letters_only(spark):
    df = spark.createDataFrame([(c[0],) for c in CLEANING_CASES if c[0]], "t string")
    once = df.select(tx.clean_standard("t").alias("a"))
    twice = once.select("a", tx.clean_standard("a").alias("b"))
    for r in twice.collect():
        assert r.a == r.b
        assert "  " not in r.a and r.a == r.a.strip()


def test_url_ends_at_non_breaking_space(spark):
    df = spark.createDataFrame([("http://a b",)], "t string")
    assert df.select(tx.clean_standard("t")).first()[0] == "b"
    assert df.select(tx.clean_compat("t")).first()[0] == " b"


def test_tag_notions(spark):
    tokens = ["#a", "#123", "#", "#Spark!", "x#tag", ";#tag", ""]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    fan_out = [r.t for r in df.where(tx.is_hashtag_piece("t")).collect()]
    notebook = [r.t for r in df.where(tx.bears_hashtag("t")).collect()]
    assert fan_out == ["#a", "#123", "#", "#Spark!"]
    assert notebook == ["#a", "#Spark!", ";#tag"]


def test_hashtags_are_distinct_lower_sorted(spark):
    df = spark.createDataFrame([("#Voltix and #VOLTIX, #été_2024 x#y",), (None,), ("none",)], "t string")
    got = [r[0] for r in df.select(tx.hashtags("t")).collect()]
    assert got == [["#voltix", "#y", "#été_2024"], None, []]


def test_mentions_and_retweets(spark):
    df = spark.createDataFrame([("RT @Bob_1: hi @ann x@no @ann",)], "t string")
    r = df.select(tx.mentions("t").alias("m"), tx.retweet_handle("t").alias("rt")).first()
    assert r.m == ["bob_1", "ann", "ann"] and r.rt == "bob_1"


def test_split_spaces_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("mot1 mot2 ",), ("mot3 mot4 ",), (" mot5 mot6 ",)], "t string")
    pieces = df.select(F.explode(tx.split_spaces("t")).alias("p")).collect()
    assert len(pieces) == 10 and sum(1 for p in pieces if p.p == "") == 4
    chars = df.select(F.explode(tx.code_points("t")).alias("c")).collect()
    assert len(chars) == 31 and sum(1 for c in chars if c.c == " ") == 7


def test_code_points_count_surrogate_pairs_once(spark):
    df = spark.createDataFrame([("a😀\n",)], "t string")
    got = df.select(F.explode(tx.code_points("t")).alias("c")).select(tx.code_point("c")).collect()
    assert [r[0] for r in got] == [97, 0x1F600, 10]


@pytest.mark.parametrize("text,expected", [
    ("https://T.Example:8080/x and http://b.test?q https://…", ["t.example", "b.test", "…"]),
    ("no links", []),
])
def test_link_hosts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tx.link_hosts("t")).first()[0] == expected


def test_word_shingles(spark):
    df = spark.createDataFrame([(["a", "b", "c", "a", "b", "c"],), (["a", "b"],)], "t array<string>")
    got = [r[0] for r in df.select(tx.word_shingles("t")).collect()]
    assert sorted(got[0]) == ["a b c", "b c a", "c a b"] and got[1] is None
