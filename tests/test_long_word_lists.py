"""Scores and labels do not change when the lexicon grows beyond what fits into a literal."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from postflow.operators import models as md
from postflow.operators.features import post_terms
from postflow.operators.sentiment import MAP_LEXICON_LIMIT
from postflow.plans import models, watch
from postflow.plans.common import current
from postflow.session import fresh_dir, read_table
from postflow.sinks.tables import read_batches
from postflow.streaming import jobs


@pytest.fixture
def lexicons(spark):
    """The given lexicon, and one with words added that no text holds."""
    given = read_table(spark, data_dir("sf0.001"), "lexicon")
    more = spark.range(MAP_LEXICON_LIMIT + 1).select(
        F.concat(F.lit("unused0"), "id").alias("word"), F.lit("term").alias("kind"),
        F.lit(1).cast("decimal(4,2)").alias("polarity"), F.lit(1).cast("decimal(4,2)").alias("subjectivity"))
    return given, given.unionByName(more, allowMissingColumns=True)


def test_streams_score_alike(spark, lexicons):
    topic = read_table(spark, data_dir("sf0.001"), "topic_messages")
    source = fresh_dir(spark, "test_topic")
    topic.repartition(2).write.parquet(source)
    documents, hours = [], []
    for lexicon in lexicons:
        base = fresh_dir(spark, "test_lexicons")
        stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.sentiment_stream(stream, lexicon, base + "/documents", base + "/rejected", base + "/c1")
        jobs.windowed_sentiment_stream(stream, lexicon, base + "/hours", base + "/c2")
        documents.append(spark_rows(read_batches(spark, base + "/documents").select(*jobs.SENTIMENT_COLUMNS)))
        hours.append(spark_rows(jobs.hourly_sentiment(spark, base + "/hours").withColumn(
            "avg_polarity", F.round("avg_polarity", 9))))
    assert documents[0] and documents[0] == documents[1]
    assert hours[0] and hours[0] == hours[1]


def test_classifier_labels_alike(spark, lexicons):
    reviews = read_table(spark, data_dir("sf0.001"), "film_reviews")
    labelled = []
    for lexicon in lexicons:
        model = md.fit_classifier(reviews.where("label IS NOT NULL"), lexicon, ["review_id"])
        labelled.append(spark_rows(md.apply_classifier(model, reviews, lexicon, ["review_id"], ["review_id"])))
    assert labelled[0] and labelled[0] == labelled[1]


def test_topic_model_names_its_terms(spark):
    d = data_dir("sf0.001")
    rows = models.topic_model(spark, d).collect()
    stop = {r.word for r in read_table(spark, d, "stop_words").collect()}
    posts = current(spark, d)
    terms = {r.id: set(r.terms) - stop for r in posts.where("text IS NOT NULL").select(
        "id", post_terms(posts).alias("terms")).collect()}
    assert len(rows) == len(terms)
    for r in rows:
        assert abs(sum(r.mixture) - bool(terms[r.id])) < 1e-6 and r.topic_weight == max(r.mixture)
        assert len(r.topic_terms) == 10 and not stop & {t.term for t in r.topic_terms}


def test_row_writer_receives_every_scored_message(spark):
    d = data_dir("sf0.001")
    want = watch.scored_messages(read_table(spark, d, "topic_messages"), read_table(spark, d, "lexicon"))
    assert spark_rows(watch.foreach_delivery(spark, d)) == spark_rows(want)
