"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes of 64 bits are cut into four segments, each with an index of its own. A search
first visits the codes that share a whole segment with the query, then those
with one differing bit in a segment, and so on. A code that is first met in
segment i (from 0) at radius r differs in at least ``4 * r + i`` bits. A query therefore
skips a segment once that bound exceeds its k-th best verified distance, and is
done when it skips all. The radius grows for the other queries only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import stored

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS


def sign_code(vector: str | Column) -> Column:
    """A vector's code: bit i is set if component i is above 0.

    Null vectors have no code; more than 64 components are an error.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i))
                       .otherwise(F.lit(0).cast("bigint")))
    code = F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) > BITS, F.raise_error(F.lit("a code holds 64 components"))).otherwise(
        F.when(vector.isNotNull(), code))


def _segment(code: Column, i: int) -> Column:
    return F.shiftrightunsigned(code, WIDTH * i).bitwiseAND(F.lit((1 << WIDTH) - 1)).cast("int")


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _segments(df: DataFrame, code: str) -> DataFrame:
    parts = F.array(*[F.struct(F.lit(i).alias("segment"), _segment(F.col(code), i).alias("value"))
                      for i in range(SEGMENTS)])
    return df.select("*", F.explode(parts).alias("part")).select("*", "part.*").drop("part")


def _first_met(a: Column, b: Column, radius: int) -> Column:
    """The pair has not been seen before: no segment is closer, and no earlier one as close."""
    near = [_distance(_segment(a, i), _segment(b, i)) for i in range(SEGMENTS)]
    test = F.lit(True)
    for i, d in enumerate(near):
        test = test & (d >= F.when(F.col("segment") > i, radius + 1).otherwise(radius))
    return test


def nearest_codes(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``rows`` for each of ``queries``, both ``id, code``.

    Returns ``query_id, id, distance, rank``; ties go to the smaller id. A row finds
    itself if it is also a query. Rows with a null id or code are ignored, and equal
    rows count once. With fewer than ``k`` rows, all are returned.
    """
    by_id = Window.partitionBy("code").orderBy("id")
    # Of equal codes only the k smallest ids can be among the results.
    index = stored(rows.dropna(subset=["id", "code"]).select("id", "code").distinct()
                   .withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k)
                   .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    segments = stored(_segments(index.select("code", F.size("ids").alias("n")), "code"))
    asked = stored(queries.dropna(subset=["id", "code"]).select("id", F.col("code").alias("query")).distinct())
    open_ = asked.select("query").distinct().withColumn("bound", F.lit(BITS))
    found = None
    for radius in range(WIDTH + 1):
        flips = [sum(1 << b for b in c) for c in combinations(range(WIDTH), radius)]
        probes = (_segments(open_, "query").where(F.col("segment") + SEGMENTS * radius <= F.col("bound"))
                  .withColumn("flip", F.explode(F.lit(flips)))
                  .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))
        distance = _distance(F.col("query"), F.col("code"))
        # Spark takes the probes for as few as the queries and would broadcast them.
        new = (probes.join(segments.hint("merge"), ["segment", "value"])
               .where((distance <= F.col("bound")) & _first_met(F.col("query"), F.col("code"), radius))
               .select("query", "code", "n", distance.alias("distance")))
        found = stored(new if found is None else found.unionByName(new))
        # The distance within which k rows are known. Beyond it, nothing can be a result.
        upto = F.sum("n").over(Window.partitionBy("query").orderBy("distance"))
        known = (found.groupBy("query", "distance").agg(F.sum("n").alias("n")).withColumn("upto", upto)
                 .where(F.col("upto") >= k).groupBy("query").agg(F.min("distance").alias("kth")))
        open_ = stored(open_.select("query").join(known, "query", "left")
                       .select("query", F.coalesce("kth", F.lit(BITS)).alias("bound"))
                       .where(F.col("bound") >= SEGMENTS * (radius + 1)))
        if open_.isEmpty():
            break
    best = Window.partitionBy("query").orderBy("distance", "id")
    results = (found.join(index, "code").select("query", "distance", F.explode("ids").alias("id"))
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return asked.withColumnRenamed("id", "query_id").join(results, "query").select("query_id", "id", "distance", "rank")
