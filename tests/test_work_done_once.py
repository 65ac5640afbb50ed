"""Jobs on large tables clean each text once, merge waiting files together and hold little per task."""

import re

import pytest
from pyspark.sql import functions as F

from postflow.operators.similarity import similar_pairs
from postflow.plans import archive, listener_streams, models, sketches

TEXTS = ["good morning river bank", "bad evening in town", "the river was good", "rain and bad roads", "abba", None] * 5


@pytest.fixture
def folder(spark, tmp_path):
    posts = [(i, t, "en", i) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(posts, "id bigint, text string, lang string, received_at bigint").write.parquet(
        f"{tmp_path}/posts.parquet")
    spark.createDataFrame([("good", "term", 0.5, 0.5, None), ("bad", "term", -0.5, 0.5, None)],
                          "word string, kind string, polarity double, subjectivity double, factor double").write.parquet(
        f"{tmp_path}/lexicon.parquet")
    spark.createDataFrame([("the", "en")], "word string, lang string").write.parquet(f"{tmp_path}/stop_words.parquet")
    return str(tmp_path)


def test_characters_are_counted_without_a_row_for_each_post(spark, folder):
    found = archive.character_counts(spark, folder)
    assert {(r.n, r.n_posts) for r in found.where("ch = 'b'").collect()} == {(25, 20)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*id#", plan)


def test_polarity_is_not_worked_out_again_for_a_filter(spark, folder):
    found = sketches.polarity_quantiles_approx(spark, folder)
    assert [r.value for r in found.orderBy("q").collect()] == [-0.5, -0.5, 0.0, 0.5, 0.5]
    filters = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert not any("regexp" in x or "_hits" in x or "aggregate(" in x for x in filters)


@pytest.mark.parametrize("job", [models.topic_clusters, models.topic_model])
def test_models_read_each_text_a_few_times_only(spark, folder, monkeypatch, job):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    posts = spark.read.parquet(f"{folder}/posts.parquet").withColumn("text", counted("text"))
    monkeypatch.setattr(models, "current", lambda *_: posts)
    assert job(spark, folder, k=2).count() > 0
    assert read.value <= 4 * len(TEXTS)


def test_all_similar_pairs_are_found_at_a_low_threshold(spark):
    sets = {i: {f"{i // 2}-{j}" for j in range(i % 2 * 4, i % 2 * 4 + 12)} for i in range(80)}
    df = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id bigint, items array<string>")
    got = sorted((r.id_a, r.id_b, r.similarity) for r in similar_pairs(df, "id", "items", 0.5).collect())
    assert got == [(i, i + 1, 0.5) for i in range(0, 80, 2)]


def test_waiting_files_are_merged_together(spark, tmp_path):
    line = '{"id": %d, "text": "made up for this test", "user": {"id": 1}}'
    rows = [(f"f{i}", 1, line % i) for i in range(4)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").withColumn(
        "landed_at", F.timestamp_seconds("line_no"))
    lines.repartition(4, "file_name").sortWithinPartitions("file_name").write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/feed_lines.parquet")
    state = tmp_path / "state"
    for _ in range(2):
        found = listener_streams.incremental_file_ingest(spark, str(tmp_path), str(state))
        assert sorted(r.id for r in found.collect()) == [0, 1, 2, 3]
        assert len(list((state / "archive/versions").glob("*.json"))) == 1
