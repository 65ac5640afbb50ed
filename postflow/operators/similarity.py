"""Near-duplicate detection: candidates by runs of hashes, verified exactly.

Each document's set (e.g. word shingles) is hashed once and sorted into a ring.
Documents that share a run of neighbouring hashes become candidates; candidates are
then verified with their exact Jaccard similarity. No similar pair is missed: in the ring of
both documents' hashes, each hash that only one of them has breaks as many runs as a run is
long, and runs are so short that some stay whole (see :func:`run_length`).

Identical sets are folded into one representative (grouped by the set
itself, so no hash collision can merge two texts) before the band join, so a
text copied many times adds one member to a run, not many; its copies are
paired afterwards (all of them are true pairs). Large runs and groups of copies
are cut into chunks, and every two chunks are paired in a task of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a group that one task pairs with each other at most.
CHUNK = 10_000


def run_length(threshold: float) -> int:
    """The most neighbours that two sets of this similarity are sure to share somewhere in their ring.

    At most ``1 - threshold`` of the ring's hashes belong to one set only.
    """
    return max(1, math.ceil(1 / (1 - threshold) - 1e-9) - 1) if threshold < 1 else 1


def jaccard(a, b):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def pairs_within(rows: DataFrame, group: list[str], key: str, chunk: int = CHUNK) -> DataFrame:
    """Every pair ``a < b`` of different ``key`` values that share a group; one row for each group they share.

    ``rows`` holds each key once in a group. Members of a group of more than ``chunk`` rows are
    dealt to chunks by a hash of their key, and each two chunks meet under their own join
    key, so no task pairs more than about ``chunk`` rows with as many others. Null groups have no pairs.
    """
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / chunk).cast("int")
    dealt = (rows.join(sizes, group).withColumn("_parts", parts)
             .withColumn("_own", F.pmod(F.xxhash64(key), F.col("_parts")).cast("int")))
    low = dealt.select(*group, F.col(key).alias("_a"), F.col("_own").alias("_low"),
                       F.explode(F.sequence("_own", F.col("_parts") - 1)).alias("_high"))
    high = dealt.select(*group, F.col(key).alias("_b"), F.col("_own").alias("_high"),
                        F.explode(F.sequence(F.lit(0), "_own")).alias("_low"))
    met = low.join(high, [*group, "_low", "_high"]).where("_low < _high OR _a < _b")
    return met.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))


def similar_pairs(docs: DataFrame, key: str, items: str, threshold: float) -> DataFrame:
    """Pairs ``key_a < key_b`` whose item sets have Jaccard >= ``threshold``.

    ``docs`` holds ``key`` and a distinct array ``items``; rows whose array is empty or null have no pairs.
    """
    from postflow.session import shared_dir
    shared_dir(docs.sparkSession)
    # The sets feed five branches below; writing them once to the shared
    # checkpoint folder keeps the upstream text pipeline from running five times.
    d = docs.select(key, F.sort_array(F.col(items)).alias("s")).checkpoint().where(F.size("s") > 0)
    reps = d.groupBy("s").agg(F.min(key).alias("_rep"))
    length = run_length(threshold)
    hashed = reps.select("_rep", F.sort_array(F.transform("s", lambda x: F.xxhash64(x))).alias("_h"))
    ring = hashed.select("_rep", "_h", F.concat("_h", F.slice("_h", 1, length - 1)).alias("_ring"))
    runs = ring.select("_rep", F.explode(F.array_distinct(F.transform(
        "_h", lambda _, i: F.xxhash64(F.slice("_ring", i + 1, length))))).alias("_run")).checkpoint()
    cand = pairs_within(runs, ["_run"], "_rep").distinct().toDF("ra", "rb")
    sets = reps.select("_rep", "s")
    scored = (cand.join(sets.select(F.col("_rep").alias("ra"), F.col("s").alias("sa")), "ra")
              .join(sets.select(F.col("_rep").alias("rb"), F.col("s").alias("sb")), "rb")
              .withColumn("similarity", jaccard(F.col("sa"), F.col("sb")))
              .where(F.col("similarity") >= threshold).select("ra", "rb", "similarity"))
    members = d.join(reps, "s").select(key, "_rep")
    ma = members.select(F.col(key).alias("ka"), F.col("_rep").alias("ra"))
    mb = members.select(F.col(key).alias("kb"), F.col("_rep").alias("rb"))
    across = (scored.join(ma, "ra").join(mb, "rb")
              .select(F.least("ka", "kb").alias(f"{key}_a"), F.greatest("ka", "kb").alias(f"{key}_b"), "similarity"))
    within = pairs_within(members, ["_rep"], key).select(
        F.col("a").alias(f"{key}_a"), F.col("b").alias(f"{key}_b"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within)
