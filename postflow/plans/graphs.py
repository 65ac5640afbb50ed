"""Graph and similarity jobs over current posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import text as tx
from postflow.operators.graphs import connected_components, pagerank
from postflow.operators.similarity import similar_pairs
from postflow.plans.common import current


def mention_edges(cur: DataFrame) -> DataFrame:
    """Distinct (author handle -> mentioned handle) pairs, self-edges dropped."""
    e = cur.select(F.lower(F.col("user.screen_name")).alias("src"), F.explode(tx.mentions("text")).alias("dst"))
    return e.where("src IS NOT NULL AND src <> dst").distinct()


def mention_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of handles over the who-mentions-whom graph."""
    e = mention_edges(current(spark, data_dir)).checkpoint()
    r = pagerank(e)
    ind = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    outd = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))
    return (r.join(ind, "node", "left").join(outd, "node", "left")
            .select(F.col("node").alias("handle"), "rank",
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the tags-used-together graph."""
    tags = current(spark, data_dir).select(tx.hashtags("text").alias("tags")).where(F.size("tags") > 0)
    nodes = tags.select(F.explode("tags").alias("node")).distinct()
    # A post's tags are connected once each is linked to the first of them.
    edges = tags.select(F.get("tags", 0).alias("a"), F.explode("tags").alias("b")).where("a != b").distinct()
    comp = connected_components(nodes, edges).checkpoint()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def near_duplicate_posts(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current posts whose word-triple sets have Jaccard >= ``threshold``."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    # Tokens are a column of their own, so that each text is cleaned once however often its shingles refer to them.
    words = cur.select("id", tx.letter_tokens(tx.clean_standard("text")).alias("words"))
    return similar_pairs(words.select("id", tx.word_shingles("words", 3).alias("sh")), "id", "sh", threshold)
