"""Mixing sources to target weights by systematic sampling.

Each source gets a target size and with it an expected number of copies of every
document. The expected copies are summed along the source, one random offset is
added, and a document is taken once for every whole number that the sum crosses
at it. Documents are ordered by size, so the words taken follow the target
closely and not only the number of documents.

The order is cut into cells (source, size class, hash of the id). Sums up to each
cell come from counts of cells; only the rows of one cell are ever sorted
together, so a source with most of the corpus spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import replacing, stored

#: Copies are counted in whole parts of one, so that sums are exact in any order.
ONE = 1 << 24
CLASSES_PER_DOUBLING = 32
BUCKETS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code point order, null last, take the ``weights`` in turn. They share
    ``share`` times the total size by weight. No target exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight. An empty source
    has target 0.
    """
    if share > most:
        raise ValueError("the share can't exceed what the sources may give")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("weight", turn).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # From the source that fills up first to the last: what is left of the total for it and
    # all later ones, per unit of weight. It is full if that level reaches its limit.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (ranked
              .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share))
                          - F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit"))
              .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", F.col("left") / F.col("open"))
              .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit")))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return ranked.select("source", "source_size", F.when(F.col("full"), F.col("limit"))
                         .otherwise(level * F.col("weight")).alias("target"))


def with_copies(df: DataFrame, weights: Sequence[float], share: float, most: float, source: str = "source",
                size: str = "size", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    The choice depends on keys, sizes, sources and ``seed`` alone, so a rerun
    repeats it. Null sources form one source; null keys are ordered like one key;
    a null size counts as 0. Equal rows may be taken different numbers of times.
    Columns with the names of the added ones are replaced.
    """
    spread = F.xxhash64(F.lit(seed), F.col(f"`{key}`").cast("string"))
    rows = df.select(
        F.struct(*replacing(df, "source_size", "target", "copies")).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`")), F.lit("null")).alias("src"),
        F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("bigint").alias("n"), spread.alias("spread"))
    rows = (rows.withColumn("class", F.floor(F.log2(F.col("n") + F.lit(1.0)) * CLASSES_PER_DOUBLING).cast("int"))
            .withColumn("bucket", F.pmod("spread", F.lit(BUCKETS)).cast("int")))

    # At most BUCKETS rows for each class, and a few hundred classes for each source, at any corpus size.
    cells = stored(rows.groupBy("src", "class", "bucket").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("words")))
    classes = cells.groupBy("src", "class").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    classes_before = F.sum("docs").over(Window.partitionBy("src").orderBy("class")) - F.col("docs")
    buckets_before = F.sum("docs").over(Window.partitionBy("src", "class").orderBy("bucket")) - F.col("docs")
    totals = classes.groupBy("src").agg(F.sum("words").alias("source_size")).withColumn(
        "source", F.when(F.col("src") != "null", F.expr("substring(src, 2)")))
    targets = source_targets(totals, weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("src"), "source_size", "target",
        F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0) * ONE)
        .cast("bigint").alias("expected"))
    starts = (cells.select("src", "class", "bucket", buckets_before.alias("b"))
              .join(classes.select("src", "class", classes_before.alias("c")), ["src", "class"])
              .join(targets, "src")
              .withColumn("start", (F.col("b") + F.col("c")) * F.col("expected")
                          + F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "src"), F.lit(ONE)))
              .drop("b", "c"))

    along = Window.partitionBy("src", "class", "bucket").orderBy("spread", "n").rowsBetween(
        Window.unboundedPreceding, 0)
    end = F.col("start") + F.sum("expected").over(along)
    crossed = F.floor(end / F.lit(ONE)) - F.floor((end - F.col("expected")) / F.lit(ONE))
    return (rows.join(starts, ["src", "class", "bucket"])
            .select("row.*", "source_size", "target", crossed.cast("int").alias("copies")))


def mixed(df: DataFrame, weights: Sequence[float], share: float, most: float, source: str = "source",
          size: str = "size", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``df``, with all its columns, as often as :func:`with_copies` takes it."""
    rows = df.select(F.struct("*").alias("given"), F.col(f"`{source}`").alias("source"),
                     F.col(f"`{size}`").alias("size"), F.col(f"`{key}`").alias("key"))
    taken = with_copies(rows, weights, share, most, key="key", seed=seed).where("copies > 0")
    return taken.select("given", F.explode(F.sequence(F.lit(1), "copies"))).select("given.*")
