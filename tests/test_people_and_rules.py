"""Mentions, pseudonyms, learnt words and lost posts. All posts and reviews are made up for these tests."""

import datetime as dt
import hashlib
import json
import math
import re

import pytest
import regex
from pyspark.sql import functions as F
from postflow.operators.asof import as_of
from postflow.operators.lexicon import as_lexicon, learn_polarities
from postflow.sources.topic import post_messages


def at(hour, minute=0, day=4):
    return dt.datetime(2024, 3, day, hour, minute)


def test_as_of_takes_the_fact_in_force(spark):
    facts = [("ann", at(9), 1, "first"), ("ann", at(9), 2, "same time, greater rank"), ("ann", at(14, 30), 3, "later"),
             ("bob", at(20), 4, "bob"), ("bob", at(20), 5, "bob again")]
    events = [(1, "ann", at(9)), (2, "ann", at(8)), (3, "ann", at(14, 29)), (4, "ann", at(14, 31)), (5, "ann", at(1, day=9)),
              (6, "bob", at(1)), (7, "eve", at(9)), (7, "eve", at(9))]
    got = as_of(spark.createDataFrame(events, "no int, who string, t timestamp"),
                spark.createDataFrame(facts, "who string, t timestamp, rank bigint, name string"), "who", "t", "rank")
    assert sorted((r.no, r.fact and r.fact.name) for r in got.collect()) == [
        (1, "same time, greater rank"), (2, "same time, greater rank"), (3, "same time, greater rank"), (4, "later"),
        (5, "later"), (6, "bob again"), (7, None), (7, None)]


def test_as_of_spreads_a_busy_key(spark):
    facts = spark.range(5000).select(F.lit("bot").alias("who"), F.timestamp_seconds(F.col("id") * 600).alias("t"), "id")
    got = as_of(facts.withColumnRenamed("id", "event"), facts, "who", "t", "id")
    assert got.where("event != fact.id").count() == 0 and got.count() == 5000
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 1500


def test_negated_words_count_for_the_other_label(spark):
    lexicon = spark.createDataFrame([("not", "negator", None, None, None), ("very", "intensifier", None, None, 1.5)],
                                    "word string, kind string, polarity double, subjectivity double, factor double")
    lexicon = lexicon.select("word", "kind", *[F.col(c).cast("decimal(4,2)").alias(c)
                                               for c in ("polarity", "subjectivity", "factor")])
    rows = ([("so good and plain", "POSITIVE")] * 20 + [("not very good and plain", "NEGATIVE")] * 20
            + [("awful and plain", "NEGATIVE")] * 20 + [("not awful and plain", "POSITIVE")] * 20 + [(None, "POSITIVE"), ("", "NEGATIVE")])
    texts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id bigint, text string, label string")
    words = {r.word: r.polarity for r in learn_polarities(texts.repartition(3), lexicon, ["id"]).collect()}
    assert words["good"] > 0.5 and words["awful"] < -0.5 and not {"and", "plain", "not", "very"} & set(words)
    assert as_lexicon(learn_polarities(texts, lexicon, ["id"]), lexicon).where("kind = 'negator'").count() == 1


def matches(post, rule):
    """Whether a post meets all conditions of a rule, in plain Python."""
    tokens = set(regex.findall(r"#?[\p{L}\p{N}_]+", (post.text or "").lower()))
    hits = [t in tokens or (t[0] != "#" and "#" + t in tokens) for t in rule.value.lower().split()]
    if not (all(hits) if rule.match_mode == "all" else any(hits)) or rule.lang not in (None, post.lang):
        return False
    if rule.geo_lat is None:
        return True
    ring = post.place and post.place.bounding_box and post.place.bounding_box.coordinates
    if not ring or not ring[0]:
        return False
    lon, lat, lon2, lat2 = map(math.radians, (*ring[0][0], rule.geo_lon, rule.geo_lat))
    cosine = math.sin(lat) * math.sin(lat2) + math.cos(lat) * math.cos(lat2) * math.cos(lon - lon2)
    return 6371.0088 * math.acos(min(1, cosine)) <= rule.radius_km
