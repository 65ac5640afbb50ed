"""Topic jobs that keep state: any split into batches, restarts and repeated batches give equal rows.

All messages here are made up.
"""

import datetime as dt
import json
import os

import pytest

from compare import spark_rows
from conftest import data_dir
from postflow.plans import listener_streams
from postflow.session import read_table
from postflow.sinks.tables import read_batches
from postflow.sources import topic as tp
from postflow.streaming import jobs


def streamed(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))


def forget_last_batch(checkpoint):
    """As after a failure between a batch's work and the note that it is done."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))


def message(offset, second, post_id, text):
    value = {"tweet": {"id": str(post_id), "text": text, "created_at": "2024-03-04T07:49:13.000Z"}}
    return (None, json.dumps(value).encode(), "t", 0, offset, dt.datetime(2024, 3, 4, 8, 0, second), 0)


def test_an_earlier_message_replaces_the_one_that_counted(spark, tmp_path):
    lexicon = read_table(spark, data_dir("odd"), "lexicon")
    schema = read_table(spark, data_dir("odd"), "topic_messages").schema
    landing, base = tmp_path / "landing", str(tmp_path)
    for rows in ([message(5, 9, 1, "#late"), message(6, 9, 2, "#other")], [message(1, 3, 1, "#early")],
                 [message(7, 20, 2, "#again")]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(landing))
        jobs.tag_rollup_stream(spark, streamed(spark, landing, schema), lexicon, base + "/delivered", base + "/rollup",
                               base + "/checkpoint")
    rows = jobs.hourly_tags(read_batches(spark, base + "/rollup")).collect()
    assert sorted((r.tag, r.n_posts) for r in rows) == [("#early", 1), ("#other", 1)]


def test_topics_off_the_list_add_nothing(spark, tmp_path):
    d, state = data_dir("odd"), str(tmp_path)
    both = spark_rows(listener_streams.consume_fanout_topics(spark, d, state))
    assert spark_rows(listener_streams.consume_fanout_topics(spark, d, state)) == both
    one = spark_rows(listener_streams.consume_fanout_topics(spark, d, topics=("tokens",)))
    assert one == {row: n for row, n in both.items() if row[0] == "tokens"}
    assert sum(row[2] for row in one) == listener_streams.stream_tokens(spark, d).count()


@pytest.mark.parametrize("job", [
                                 listener_streams.incremental_file_ingest, listener_streams.stream_places])
def test_jobs_go_on_from_their_state(spark, tmp_path, job):
    first = spark_rows(job(spark, data_dir("odd"), state=str(tmp_path)))
    assert spark_rows(job(spark, data_dir("odd"), state=str(tmp_path))) == first


def test_text_after_the_envelope_is_no_json(spark):
    rows = [(b'{"date_time": "2024-03-04 08:00:00"}',), (b'{"date_time": "2024-03-04 08:00:00"} xyz',)]
    assert tp.object_messages(spark.createDataFrame(rows, "value binary")).count() == 1
