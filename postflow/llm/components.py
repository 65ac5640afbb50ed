"""Distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import discard, stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first())


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node that is not itself the smallest of its component.

    ``links`` holds two bigint columns ``a, b``. Every round hangs each node's larger
    neighbours, then its smaller ones, below the smallest node it knows, so the
    links of a component shrink to a star in a logarithmic number of rounds
    whatever its shape. Only a count and a checksum of the links reach the driver.
    Null ends and links of a node to itself are ignored.
    """
    tree = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct())
    before = _state(tree)
    while before[0]:
        both = tree.select(F.col("node").alias("x"), F.col("root").alias("y")).unionByName(
            tree.select(F.col("root").alias("x"), F.col("node").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        larger = both.where("y > x").join(least, "x").select(F.col("y").alias("node"), F.col("m").alias("root"))
        larger = stored(larger.distinct())
        parent = larger.groupBy("node").agg(F.min("root").alias("m"))
        smaller = larger.join(parent, "node").select(
            F.explode(F.array(F.struct("node", F.col("m").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("m").alias("root")))).alias("l")).select("l.*")
        shorter = stored(smaller.where("node != root").distinct())
        discard(tree, larger)
        tree = shorter
        after = _state(tree)
        if after == before:
            break
        before = after
    return tree
