"""Streaming jobs: several landed files, a restart, and batch equality."""

import os
import tempfile

import pyspark.sql.functions as F
import pytest

from compare import spark_rows
from conftest import data_dir
from postflow.session import read_table
from postflow.sinks.tables import KeyedTable, read_batches
from postflow.streaming import jobs


def split_into_files(spark, table, key, n, root):
    """Write ``table`` as ``n`` Parquet files in a new folder; returns the folders per part."""
    parts = []
    for i in range(n):
        p = os.path.join(root, f"part{i}")
        table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i).coalesce(1).write.parquet(p)
        parts.append(p)
    return parts


def land(parts, landing, upto):
    """Move the first ``upto`` part files into the landing folder (as the collector would)."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(landing, f"p{i}.parquet")):
                os.link(os.path.join(p, f), os.path.join(landing, f"p{i}.parquet"))


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="postflow-test-")


def test_sentiment_stream_restart_equals_batch(spark, work):
    d = data_dir("sf0.001")
    topic = read_table(spark, d, "topic_messages")
    lex = read_table(spark, d, "lexicon")
    parts = split_into_files(spark, topic, "offset", 3, os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    docs, quarantine, ckpt = [os.path.join(work, x) for x in ("docs", "quarantine", "ckpt")]

    def run():
        stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.sentiment_stream(stream, lex, docs, quarantine, ckpt)

    land(parts, landing, 2)
    run()
    land(parts, landing, 3)
    run()
    run()
    got = spark_rows(read_batches(spark, docs).select(*jobs.SENTIMENT_COLUMNS))
    from postflow.sources import topic as tp
    want = spark_rows(jobs.score_messages(tp.decode(topic).where("reason IS NULL"), lex))
    assert got == want
    rejected = read_batches(spark, quarantine).count()
    assert rejected + sum(got.values()) == topic.count()


def test_ingest_each_file_once(spark, work):
    d = data_dir("odd")
    lines = read_table(spark, d, "feed_lines")
    parts = split_into_files(spark, lines, "file_name", 2, os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    archive, quarantine, ckpt = [os.path.join(work, x) for x in ("archive", "quarantine", "ckpt")]

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.ingest_stream(spark, stream, archive, quarantine, ckpt)

    land(parts, landing, 1)
    run()
    land(parts, landing, 2)
    run()
    run()
    t = KeyedTable(spark, archive, ["id"], ["landed_at", "file_name", "line_no"], descending=False).read()
    from postflow.plans.listener_streams import incremental_file_ingest
    assert spark_rows(t.select(*jobs.INGEST_COLUMNS)) == spark_rows(incremental_file_ingest(spark, d))


def test_dedupe_never_repeats_an_id(spark, work):
    d = data_dir("odd")
    topic = read_table(spark, d, "topic_messages")
    parts = split_into_files(spark, topic, "offset", 3, os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for k in (1, 2, 3):
        land(parts, landing, k)
        stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        jobs.dedupe_stream(spark, stream, out, ckpt)
    got = jobs.delivered_posts(spark, out).read()
    assert got.count() == got.select("id").distinct().count()
    from postflow.sources import topic as tp
    assert got.count() == tp.post_messages(topic).select("id").distinct().count()
