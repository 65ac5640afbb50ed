"""As-of join: for every event, the fact that was in force for its key at its time.

A window per key would sort all rows of a busy key in one task. As with sessions, rows are cut into
(key, hour) buckets: an event finds its fact in its own bucket or takes the last one of the buckets
before, which a small table with one row per bucket provides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(events: DataFrame, facts: DataFrame, key: str, at: str, rank: str, bucket: str = "hour") -> DataFrame:
    """``events`` with a column ``fact``: the latest row of ``facts`` at or before the event's time.

    Without one, it is the earliest row after it; NULL if the key has none. Both tables have the columns
    ``key`` and ``at``, neither of them NULL. Of facts with one time, that with the greatest ``rank``, a number, counts.
    """
    row = F.struct(F.col(at).alias("_at"), F.col(rank).alias("_rank"), F.struct(*facts.columns).alias("row"))
    known = facts.select(F.col(key).alias("_k"), F.col(at).alias("_t"), row.alias("_fact"),
                         F.lit(None).cast(events.schema).alias("_event"))
    asked = events.select(F.col(key).alias("_k"), F.col(at).alias("_t"), F.lit(None).cast(known.schema["_fact"].dataType)
                          .alias("_fact"), F.struct(*events.columns).alias("_event"))
    rows = known.unionByName(asked).withColumn("_b", F.date_trunc(bucket, "_t"))

    # A range, so that an event also sees the facts of its own instant.
    so_far = Window.partitionBy("_k", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_own", F.max("_fact").over(so_far)).where("_event IS NOT NULL")

    first = F.struct(F.col("_fact._at"), (-F.col("_fact._rank")).alias("_rank"), F.col("_fact.row"))
    buckets = rows.groupBy("_k", "_b").agg(F.max("_fact").alias("_last"),
                                           F.min(F.when(F.col("_fact").isNotNull(), first)).alias("_first"))
    per_key = Window.partitionBy("_k")
    carried = buckets.select(
        "_k", "_b", F.max("_last").over(per_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first").over(per_key).alias("_first"))
    return found.join(carried, ["_k", "_b"]).select(
        "_event.*", F.coalesce("_own.row", "_before.row", "_first.row").alias("fact"))
