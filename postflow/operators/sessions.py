"""Gap-based sessions per key, without putting a hot key in one task.

A plain ``Window.partitionBy(user)`` sorts all of a user's rows in one task,
which fails when one account writes a large share of all rows. Instead rows
are cut into (key, hour) buckets:

1. inside a bucket, each row's predecessor comes from a window on
   (key, bucket), so a hot key spreads over many tasks;
2. the first row of a bucket takes its predecessor from a small per-bucket
   table (the previous non-empty bucket's last time), ordered per key;
3. each row then belongs to the latest session start at or before it: within
   its bucket, or carried over from earlier buckets through the same table.

Only the bucket table -- one row per (key, hour) with activity -- is windowed
per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket: str = "hour",
             sums: tuple[str, ...] = ()) -> DataFrame:
    """One row per session: ``key, session_start, session_end, n_posts`` and the sums of the columns ``sums``.

    A new session starts at a key's first row and wherever the gap to the
    previous row exceeds ``gap_seconds`` (an equal gap continues it).
    """
    gap_us = gap_seconds * 1_000_000
    p = df.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), *sums).withColumn("_b", F.date_trunc(bucket, "_t"))
    w_in = Window.partitionBy("_k", "_b").orderBy("_t")
    p = p.withColumn("_prev_in", F.lag("_t").over(w_in))

    per_bucket = p.groupBy("_k", "_b").agg(F.max("_t").alias("_bmax"))
    w_b = Window.partitionBy("_k").orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_bmax", F.lag("_bmax").over(w_b))

    p = p.join(per_bucket.select("_k", "_b", "_prev_bmax"), ["_k", "_b"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bmax"))
    starts = prev.isNull() | ((F.unix_micros("_t") - F.unix_micros(prev)) > F.lit(gap_us))
    p = p.withColumn("_start", F.when(starts, F.col("_t")))

    # A range, so that posts of the same instant see the start that one of them makes.
    last_start_in = F.max("_start").over(w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    p = p.withColumn("_last_in", last_start_in)
    carried = (p.groupBy("_k", "_b").agg(F.max("_start").alias("_bstart"))
               .withColumn("_carry", F.max("_bstart").over(
                   w_b.rowsBetween(Window.unboundedPreceding, -1))))
    p = p.join(carried.select("_k", "_b", "_carry"), ["_k", "_b"])
    p = p.withColumn("_sid", F.coalesce("_last_in", "_carry"))
    return (p.groupBy("_k", "_sid")
            .agg(F.min("_t").alias("session_start"), F.max("_t").alias("session_end"),
                 F.count(F.lit(1)).alias("n_posts"), *[F.sum(c).alias(c) for c in sums])
            .select(F.col("_k").alias(key), "session_start", "session_end", "n_posts", *sums))
