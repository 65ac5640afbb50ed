"""Sharding by weighted rendezvous hashing.

Every shard draws a score for a record's key and the highest score wins. A
shard's scores do not depend on the other shards, so adding one moves only the
records that it wins, and removing one moves only the records that it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import replacing, stored


def rendezvous_shard(key: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record.

    ``key`` are the columns that identify the record, compared as text; null is a
    key like any other. A shard receives records in proportion to its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    parts = [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("\0")) for k in key]

    def score(shard: int, weight: float) -> Column:
        # 52 random bits, moved into the open interval (0, 1).
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), *parts), 12) + F.lit(0.5)) / F.lit(float(2 ** 52))
        return F.struct((F.lit(-float(weight)) / F.ln(draw)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    return scores[0]["shard"] if len(scores) == 1 else F.greatest(*scores)["shard"]


def with_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in column ``slot``.

    The rows are written once with the input task that held them. Each task's
    rows per shard are counted, the counts are summed up to where each task's
    numbers begin, and rows are numbered within their task. No task ever sorts
    a whole shard, and one key or text may repeat any number of times. A column
    that has the name of ``slot`` is replaced.
    """
    rows = df.select(F.struct(*replacing(df, slot)).alias("row"), F.col(f"`{shard}`").alias("shard"),
                     F.monotonically_increasing_id().alias("at"))
    rows = stored(rows).withColumn("task", F.shiftright("at", 33))
    before = (rows.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("first", F.sum("n").over(Window.partitionBy("shard").orderBy("task")) - F.col("n"))
              .select("shard", "task", "first"))
    within = F.row_number().over(Window.partitionBy("shard", "task").orderBy("at")) - 1
    return (rows.withColumn("within", within).join(before, ["shard", "task"])
            .select("row.*", (F.col("first") + F.col("within")).cast("bigint").alias(slot)))
