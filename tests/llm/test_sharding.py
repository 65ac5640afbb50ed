from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.llm.sharding import rendezvous_shard, with_slots


def test_one_more_shard_takes_rows_only_into_itself(spark):
    df = spark.range(20000).select(rendezvous_shard(["id"], [1] * 8).alias("a"), rendezvous_shard(["id"], [1] * 9).alias("b"))
    moved = df.where("a != b")
    assert {r.b for r in moved.select("b").distinct().collect()} == {8}
    assert abs(moved.count() - 20000 / 9) < 250


def test_weights_set_the_share(spark):
    n = Counter(r.s for r in spark.range(20000).select(rendezvous_shard(["id"], [1, 3]).alias("s")).collect())
    assert abs(n[1] / 20000 - 0.75) < 0.02
    with pytest.raises(ValueError):
        rendezvous_shard(["id"], [1, 0])


def test_slots_have_no_gaps_with_repeated_and_null_keys(spark):
    rows = [(i % 7, "x") for i in range(200)] + [(None, None)] * 100
    df = spark.createDataFrame(rows, "id bigint, slot string").repartition(5)
    out = with_slots(df.withColumn("shard", rendezvous_shard(["id"], [1] * 3))).collect()
    assert len(out) == 300
    for shard in {r.shard for r in out}:
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in out if r.id is None}) == 1


def test_empty_table(spark):
    assert with_slots(spark.range(0).withColumn("shard", F.lit(0))).columns == ["id", "shard", "slot"]
