"""Lexicon scoring: literal cases and agreement of the two plans."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postflow.operators import sentiment as se

# A small lexicon invented for the tests (not any published word list).
LEXICON = [
    ("good", "term", Decimal("0.60"), Decimal("0.50"), None),
    ("bad", "term", Decimal("-0.60"), Decimal("0.70"), None),
    ("terrible", "term", Decimal("-0.90"), Decimal("0.90"), None),
    ("horrible", "term", Decimal("-1.00"), Decimal("1.00"), None),
    ("belle", "term", Decimal("0.80"), Decimal("0.80"), None),
    ("very", "intensifier", None, None, Decimal("1.50")),
    ("très", "intensifier", None, None, Decimal("1.50")),
    ("not", "negator", None, None, None),
    ("pas", "negator", None, None, None),
]
LEX_DDL = "word string, kind string, polarity decimal(4,2), subjectivity decimal(4,2), factor decimal(4,2)"

CASES = [
    ("this is a good day", 0.6, 0.5, "Positive"),
    ("what a terrible, bad release", -0.75, 0.8, "Negative"),
    ("not good at all", -0.3, 0.5, "Negative"),
    ("very good work on spark", 0.9, 0.75, "Positive"),
    ("meeting moved to room 42", 0.0, 0.0, "Neutral"),
    ("le harcèlement est horrible", -1.0, 1.0, "Negative"),
    ("une tâche très belle", 1.0, 1.0, "Positive"),
    ("not very good", -0.45, 0.75, "Negative"),
    ("good bad", 0.0, 0.6, "Neutral"),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, LEX_DDL)


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id bigint, text string")


def _check(rows):
    for r in rows:
        _, pol, subj, lab = CASES[r.id]
        if pol is None:
            assert r.polarity is None and r.subjectivity is None and r.sentiment is None
        else:
            assert r.polarity == pytest.approx(pol) and r.subjectivity == pytest.approx(subj)
            assert r.sentiment == lab


def test_map_plan(texts, lexicon):
    _check(se.score_with_map(texts, "text", se.lexicon_map(lexicon)).collect())


def test_join_plan(texts, lexicon):
    _check(se.score_with_join(texts, "text", ["id"], lexicon).collect())


def test_label_boundaries(spark):
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0"),), (Decimal("0.01"),), (None,)], "p decimal(4,2)")
    assert [r[0] for r in df.select(se.label(F.col("p"))).collect()] == ["Negative", "Neutral", "Positive", None]


def test_plans_agree_on_posts(spark):
    from conftest import data_dir
    from postflow.plans.common import current
    from postflow.session import read_table
    d = data_dir("sf0.001")
    cur = current(spark, d).select("id", "text")
    lex = read_table(spark, d, "lexicon")
    cols = ["id", "polarity", "subjectivity", "sentiment"]
    a = se.score_with_map(cur, "text", se.lexicon_map(lex)).select(*cols)
    b = se.score_with_join(cur, "text", ["id"], lex).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_map_plan_runs_without_python(spark, texts, lexicon):
    plan = se.score_with_map(texts, "text", se.lexicon_map(lexicon))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
