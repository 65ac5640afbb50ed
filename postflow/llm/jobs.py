"""The corpus steps applied to the tables of a data folder, each ``(spark, data_dir) -> DataFrame``.

``documents`` holds ``doc_id, text, source``, ``pages`` holds ``page_id, url, html`` and
``embeddings`` holds ``vec_id, embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import (byte_bpe, code_search, html_text, line_dedup, mixing, repeated_passages, repetition, sharding, simhash,
                          warc)
from postflow.llm.common import stored, word_count
from postflow.session import fresh_dir, read_table

SHARDS = 8
NEIGHBOURS = 10
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE, MOST_COPIES = 1.5, 2.0


def rank_file() -> str:
    """The rank file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings whose sign codes are nearest, for every twentieth embedding."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), code_search.sign_code("embedding").alias("code"))
    return code_search.nearest_codes(codes.where("id % 20 = 0"), codes, NEIGHBOURS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of eight, its slot there, and its shard if a ninth were added."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.rendezvous_shard(["doc_id"], [1] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(["doc_id"], [1] * (SHARDS + 1)).alias("grown_shard"))
    return sharding.with_slots(docs).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with near-equal lines left only once in the whole corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list every capture with its payload."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path).select(
        "record_type", "record_id", "concurrent_to", "target_uri", "fields",
        F.when(F.col("record_type") == "response", warc.payload_digest(F.col("payload")))
        .otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.when(F.col("record_type") == "response", F.octet_length("payload"))
        .otherwise(F.col("fields")["content-length"]).cast("bigint").alias("payload_bytes"))
    captures = warc.assemble(stored(records))
    noted = F.col("metadata.fields")
    return captures.select(
        noted["page-id"].cast("bigint").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", noted["refers-to-page-id"].cast("bigint").alias("refers_to"))


def document_token_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and hashes of ids and decoded bytes for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.with_round_trip(docs, rank_file()).drop("text")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mix = mixing.with_copies(stored(docs), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes."""
    return repetition.with_repetition(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones word for word, and a hash of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return repeated_passages.without_repeated_passages(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
