"""The keyed table, the landed-file reader and the nightly run on top of them. All posts are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F
from postflow.sinks.tables import KeyedTable


def files(folder):
    return {os.path.join(base, f) for base, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merge_touches_only_changed_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], ["t"], parts=4)
    assert table.read() is None
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit(5).alias("t"), F.lit("old").alias("v"))
    assert sorted(table.merge(rows)) == [0, 1, 2, 3]
    before = files(tmp_path)
    assert table.merge(rows.withColumn("v", F.lit("tie"))) == [] and files(tmp_path) == before
    assert table.merge(rows.withColumn("t", F.lit(4))) == []
    assert len(table.merge(spark.createDataFrame([(7, 6, "new"), (7, 3, "late")], "k bigint, t int, v string"))) == 1
    state = table._state()
    assert sum(any(f"/{folder}/" in f for f in before) for folder in state["folders"].values()) == 3
    assert sorted(r.k for r in table.read().where("v = 'new'").collect()) == [7]
    assert table.remove(spark.range(1000, 1010).withColumnRenamed("id", "k")) == []
    assert table.delete(spark.range(7, 9).withColumnRenamed("id", "k")).count() == 198
    nulls = spark.createDataFrame([(None, None, "a"), (None, 1, "b")], "k bigint, t int, v string")
    table.merge(nulls)
    assert table.merge(nulls) == []
    assert [r.v for r in table.read().where("k IS NULL").collect()] == ["b"]


def test_earliest_first(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], ["t"], descending=False, parts=2)
    table.merge(spark.createDataFrame([(1, 5)], "k int, t int").limit(0))
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(1, 5), (1, 4)], "k int, t int"))
    assert table.merge(spark.createDataFrame([(1, 9)], "k int, t int")) == []
    assert [tuple(r) for r in table.upsert(spark.createDataFrame([(1, 2)], "k int, t int")).collect()] == [(1, 2)]


def land(root, name, *lines, end="\n"):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + end, encoding="utf-8")


def line(post_id, text, ms, **more):
    return json.dumps({"id": post_id, "text": text, "timestamp_ms": str(ms), "lang": "en", "user": {"id": 9},
                       "created_at": "Mon Mar 04 10:20:07 +0000 2024"} | more)
