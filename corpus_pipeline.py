"""From raw documents to token ids: quality rules, de-duplication, mixing, encoding.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents that go on; ``run`` stores every step's result in the cluster's shared
folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import byte_bpe, jobs, line_dedup, mixing, repetition, simhash
from postflow.llm.common import stored, word_count
from postflow.session import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = repetition.with_repetition(docs.select(F.struct("*").alias("doc"), "text"))
    return judged.where("kept").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with near-equal lines left once; those that lose all their lines go."""
    left = line_dedup.without_repeated_lines(docs).where("n_removed_lines = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: none, one or two copies."""
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count("text").alias("size"))
    return mixing.mixed(sized, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    ids = byte_bpe.with_token_ids(docs.select("doc_id", "source", "lang", "text"), jobs.rank_file())
    return ids.select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of a data folder's ``documents`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
