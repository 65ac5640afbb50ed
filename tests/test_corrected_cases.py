"""Cases with literal rows: tied times, text after a JSON value, tables addressed by URI."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from postflow.operators.sessions import sessions
from postflow.session import fresh_dir, read_table, stream_table, use_utc
from postflow.sources.feed import parsed


def test_posts_of_one_instant_share_a_session(spark):
    first, second = dt.datetime(2024, 3, 4, 10, 0), dt.datetime(2024, 3, 4, 10, 40)
    df = spark.createDataFrame([(1, first)] * 3 + [(1, second)] * 4, "user bigint, at timestamp")
    got = {tuple(r) for r in sessions(df, "user", "at", 1800).collect()}
    assert got == {(1, first, first, 3), (1, second, second, 4)}


def test_only_a_single_json_value_is_parsed(spark):
    use_utc(spark)
    # Broken lines made up for this test.
    lines = {'{"a":1}': '{"a":1}', ' {"a":1} ': '{"a":1}', '{"a":1} xyz': None, "1 2": None, '{"a":1},{"b":2}': None,
             '{"a":1}] x': None, '{"a":1}} x': None, "": None, "null": "null", '{"a":1,"a":2}': '{"a":2}', "[1,2]": "[1,2]"}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r.line: r.v for r in df.select("line", F.to_json(parsed(F.col("line"))).alias("v")).collect()} == lines


def test_streams_read_files_and_folders_alike(spark):
    folder = fresh_dir(spark, "test-stream")
    source = read_table(spark, data_dir("sf0.001"), "topic_messages")
    source.repartition(3).write.parquet(f"{folder}/topic_messages.parquet")
    places = [data_dir("sf0.001"), "file://" + data_dir("sf0.001"), folder, "file://" + folder.removeprefix("file://")]
    for i, place in enumerate(places):
        query = (stream_table(spark, place, "topic_messages").writeStream.format("memory").queryName(f"read_{i}")
                 .option("checkpointLocation", fresh_dir(spark, "test-stream")).trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"read_{i}").count() == source.count()
