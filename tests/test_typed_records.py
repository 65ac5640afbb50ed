"""Typed tables of records without a declared schema, typed envelopes, and languages. Records are made up."""

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from postflow.operators.language import detect_language
from postflow.plans import listener, listener_streams, models
from postflow.session import read_table
from postflow.sources import typed
from postflow.sources.feed import classify_lines, is_object


def test_every_field_is_a_column(spark, tmp_path):
    lines = ['{"id": 1, "user": {"a/b": null, "x~": {}}, "m": 1}', '{"id": 2.5, "ID": true, "m": "s", "user": {"n": [1, "x"]}}',
             '{"m": {"deep": {"er": 1}}, "`odd` OBJECT<": null}']
    at = dt.datetime(2024, 3, 4)
    df = spark.createDataFrame([(i, at + dt.timedelta(i), line) for i, line in enumerate(lines)],
                               "k int, landed_at timestamp, line string").withColumn("v", F.parse_json("line"))
    typed.write_typed(df, "v", ["k"], str(tmp_path / "t"))
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        table = spark.read.parquet(str(tmp_path / "t")).select("k", "record.*").orderBy("k")
        assert set(table.columns) == {"k", "id", "ID", "m", "user", "`odd` OBJECT<"}
        assert [str(r[0]) for r in table.select(F.to_json("m")).collect()] == ["1", '"s"', '{"deep":{"er":1}}']
        assert [r.ID for r in table.collect()] == [None, True, None]
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    got = {r.path: (r.types, r.n_lines, (r.first_landed_at - at).days) for r in typed.field_report(df, "v", "landed_at").collect()}
    assert got == {"/id": (["number"], 2, 0), "/ID": (["boolean"], 1, 1), "/m": (["number", "object", "string"], 3, 0),
                   "/m/deep": (["object"], 1, 2), "/m/deep/er": (["number"], 1, 2), "/user": (["object"], 2, 0),
                   "/user/a~1b": ([], 1, 0), "/user/x~0": (["object"], 1, 0), "/user/n": (["array"], 1, 1),
                   "/`odd` OBJECT<": ([], 1, 2)}


def test_feed_table_counts_rows_per_file(spark, tmp_path):
    fields = listener.typed_feed_table(spark, data_dir("odd"), str(tmp_path))
    lines = classify_lines(read_table(spark, data_dir("odd"), "feed_lines")).where(is_object(F.col("_v")))
    assert spark_rows(spark.read.parquet(f"{tmp_path}/file_counts")) == spark_rows(
        lines.groupBy("file_name").count())
    presence = listener.feed_field_presence(spark, data_dir("odd"))
    assert spark_rows(fields.where("path NOT LIKE '/%/%'").select(F.substr("path", F.lit(2)), "n_lines")) == spark_rows(
        presence.select("field", "n_lines"))


def test_posts_per_landed_file(spark, tmp_path):
    listener_streams.stream_places(spark, data_dir("odd"), str(tmp_path))
    stats = listener.landing_file_stats(spark, data_dir("odd"))
    assert spark_rows(spark.read.parquet(f"{tmp_path}/batches").select("file_name", "n_posts")) == spark_rows(
        stats.select("file_name", "n_posts"))


def test_languages(spark, tmp_path):
    found = models.detect_post_language(spark, data_dir("sf0.01"), str(tmp_path / "model")).collect()
    known = [r for r in found if r.lang not in (None, "und")]
    assert sum(r.lang == r.predicted_lang for r in known) >= 0.9 * len(known) > 500
    assert all(r.predicted_lang and 0 < r.confidence <= 1 for r in found)
    texts = spark.createDataFrame([(None,), ("",), ("#tag @you 12",), ("aujourd'hui il est très " * 2000,)], "text string")
    model = PipelineModel.load(str(tmp_path / "model"))
    codes = [r.predicted_lang for r in detect_language(model, texts).collect()]
    assert codes == ["en", "en", "en", "fr"]
