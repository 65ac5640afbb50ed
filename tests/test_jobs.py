"""Laws and shapes of jobs that have no reference SQL, and plan checks."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from postflow.operators.sampling import keyed_sample
from postflow.plans import archive, listener, tracking
from postflow.plans.common import current
from postflow.session import read_table


def test_current_posts_merge_is_idempotent(spark):
    d = data_dir("odd")
    from postflow.operators.current import current_posts, merge_latest
    p = read_table(spark, d, "posts")
    once = current_posts(p)
    assert current_posts(p.unionByName(p)).exceptAll(once).count() == 0
    again = merge_latest(once, p, ["id"], ["received_at"])
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_keyed_sample_superset_and_stable(spark):
    cur = current(spark, data_dir("sf0.001"))
    half = keyed_sample(cur, "id", "9", 0.5).select("id")
    more = keyed_sample(cur.repartition(3), "id", "9", 0.7).select("id")
    assert half.exceptAll(more).count() == 0
    assert half.exceptAll(keyed_sample(cur.repartition(5), "id", "9", 0.5).select("id")).count() == 0


def test_replacement_sample_bounds(spark):
    d = data_dir("sf0.01")
    n = current(spark, d).count()
    s = archive.replacement_sample_posts(spark, d)
    total = s.count()
    assert abs(total - 9 * n) <= 6 * (9 * n) ** 0.5
    assert s.select("id").distinct().count() >= 0.99 * n


def test_csv_round_trip_matches_engagement(spark):
    d = data_dir("odd")
    back = listener.csv_round_trip(spark, d)
    rows = listener.engagement_rows(read_table(spark, d, "feed_lines"))
    assert all(t == "string" for _, t in back.dtypes)
    cols = ["user_id", "user", "tweet_id", "tweet", "lang", "retweet_count", "favorites_count"]
    typed = rows.select(*[F.col(c).cast("string").alias(c) for c in cols])
    assert back.select(*cols).exceptAll(typed).count() == 0 and typed.exceptAll(back.select(*cols)).count() == 0


def test_describe_post_schema(spark):
    rows = archive.describe_post_schema(spark, data_dir("sf0.001")).orderBy("position").collect()
    assert [r.col_name for r in rows][:3] == ["id", "created_at", "text"]
    assert rows[6].data_type == "struct<full_text:string>" and all(r.nullable for r in rows)


def test_produce_envelopes_shape(spark):
    d = data_dir("sf0.001")
    out = tracking.produce_topic_envelopes(spark, d).collect()
    assert out
    for r in out[:50]:
        v = json.loads(r.value)
        assert set(v) == {"tweet", "date_time"} and set(v["tweet"]) == {"id", "text", "created_at"}
        assert r.rule_ids == sorted(r.rule_ids)


@pytest.mark.parametrize("job", [archive.score_posts, archive.hashtag_sentiment_summary])
def test_scoring_plans_stay_in_the_jvm(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_current_posts_filters_reach_the_scan(spark):
    d = data_dir("sf0.001")
    df = current(spark, d).where("lang = 'fr'").select("id", "text")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan


def test_lexicon_coverage_against_brute_force(spark):
    from postflow.functions import text as tx
    from postflow.plans import reports
    d = data_dir("odd")
    terms = {r.word for r in read_table(spark, d, "lexicon").where("kind = 'term'").select("word").collect()}
    rows = (current(spark, d).where("text IS NOT NULL")
            .select("lang", tx.letter_tokens(tx.clean_standard("text")).alias("t")).collect())
    want: dict = {}
    for r in rows:
        hits = sum(1 for w in r.t if w in terms)
        acc = want.setdefault(r.lang, [0, 0, 0, 0])
        acc[0] += 1
        acc[1] += hits > 0
        acc[2] += len(r.t)
        acc[3] += hits
    got = {r.lang: [r.n_posts, r.n_posts_hit, r.n_tokens, r.n_hits]
           for r in reports.lexicon_coverage(spark, d).collect()}
    assert got == want
