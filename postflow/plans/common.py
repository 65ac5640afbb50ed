"""Shared inputs of the jobs: current posts and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import hashtags
from postflow.operators.current import current_posts
from postflow.operators.sentiment import score_text
from postflow.session import read_table


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current posts: one row per id, latest capture."""
    return current_posts(posts(spark, data_dir))


def scored(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Current posts scored with the lexicon, with their hashtags.

    ``cols`` lists the post columns to carry besides ``id`` and ``text``.
    """
    keep = ["id", "text"] + [c for c in (cols or []) if c not in ("id", "text")]
    cur = current(spark, data_dir).select(*keep)
    lex = read_table(spark, data_dir, "lexicon")
    out = score_text(cur, "text", lex, key_cols=["id"])
    return out.withColumn("tags", hashtags(F.col("text")))
