"""Approximate jobs stay within their error bounds; the classifier meets its bar."""

from pyspark.sql import functions as F

from conftest import data_dir
from postflow.functions import text as tx, times
from postflow.plans import models, sketches
from postflow.plans.common import current, posts, scored


def test_top_hashtags_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = {r.tag: r.c for r in current(spark, d).select(F.explode(tx.hashtags("text")).alias("tag"))
             .groupBy("tag").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(exact.values())
    got = sketches.top_hashtags_approx(spark, d).orderBy("rank").collect()
    assert got[0].tag == "#voltix" and len(got) == min(50, len(exact))
    c50 = sorted(exact.values(), reverse=True)[min(50, len(exact)) - 1]
    kept = {r.tag for r in got}
    for r in got:
        assert abs(r.n_est - exact[r.tag]) <= 0.001 * n
        assert exact[r.tag] >= c50 - 0.002 * n
    assert all(t in kept for t, c in exact.items() if c > c50 + 0.002 * n)


def test_distinct_users_within_bounds(spark):
    d = data_dir("sf0.01")
    p = posts(spark, d).select(F.to_date(times.parse_platform_time("created_at")).alias("day"), "lang",
                               F.col("user.id").alias("uid")).where("day IS NOT NULL")
    exact = {(r.day, r.lang): r.n for r in p.groupBy("day", "lang").agg(F.countDistinct("uid").alias("n")).collect()}
    exact.update({(r.day, "ALL"): r.n for r in p.groupBy("day").agg(F.countDistinct("uid").alias("n")).collect()})
    got = {(r.day, r.lang): r.n_authors_est for r in sketches.distinct_users_approx(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= max(2, 0.03 * v) for k, v in exact.items())


def test_polarity_quantiles_within_bounds(spark):
    d = data_dir("sf0.01")
    pol = {}
    for r in scored(spark, d, ["lang"]).where("polarity IS NOT NULL").select("lang", "polarity").collect():
        pol.setdefault(r.lang, []).append(r.polarity)
    for r in sketches.polarity_quantiles_approx(spark, d).collect():
        vals = pol[r.lang]
        n = len(vals)
        assert r.value in vals
        assert sum(v < r.value for v in vals) <= (r.q + 0.01) * n
        assert sum(v <= r.value for v in vals) >= (r.q - 0.01) * n


def test_vocabulary_within_bounds(spark):
    d = data_dir("sf0.01")
    words = (current(spark, d).where("text IS NOT NULL")
             .select("lang", F.explode(tx.letter_tokens(tx.clean_standard("text"))).alias("w")))
    exact = {r.lang: r.n for r in words.groupBy("lang").agg(F.countDistinct("w").alias("n")).collect()}
    for r in sketches.vocabulary_size_approx(spark, d).collect():
        e = exact[r.lang]
        assert abs(r.n_words_est - e) <= (2 if e < 70 else 0.03 * e)


def test_classifier_meets_quality_bar(spark):
    d = data_dir("sf0.01")
    given = spark.read.parquet(f"{d}/film_reviews.parquet").select("review_id", F.col("label").alias("given"))
    out = models.classify_reviews(spark, d)
    assert out.where("label IS NULL OR score < 0 OR score > 1").count() == 0
    assert out.where("(label = 'POSITIVE') <> (score >= 0.5)").count() == 0
    lab = out.join(given, "review_id").where("given IS NOT NULL")
    assert lab.where("label = given").count() >= 0.8 * lab.count()


def test_classifier_ignores_partitioning(spark):
    d = data_dir("sf0.001")
    a = models.classify_reviews(spark, d).orderBy("review_id").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = models.classify_reviews(spark, d).orderBy("review_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_language_vote_counts_stop_words(spark):
    stop = {"fr": ["le", "la", "et"], "en": ["the", "and"], "es": ["el", "y"]}
    stop_words = spark.createDataFrame([(w, lang) for lang, ws in stop.items() for w in ws], "word string, lang string")
    rows = [(1, "Le film et la fin"), (2, "the film and le"), (3, "le the"), (4, ""), (5, "film"), (6, None)]
    df = spark.createDataFrame(rows, "id int, text string")
    got = {r.id for r in models.in_language(df, "text", ["id"], stop_words, "fr").collect()}
    assert got == {1}


def test_french_posts_are_labelled(spark):
    d = data_dir("sf0.001")
    out = models.classify_french_posts(spark, d)
    assert out.columns == ["partition", "offset", "id", "tweet", "label", "score"]
    rows = out.collect()
    assert rows, "the topic holds French posts"
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    for r in rows:
        assert 0.0 <= r.score <= 1.0
        assert r.label == ("POSITIVE" if r.score >= 0.5 else "NEGATIVE")
