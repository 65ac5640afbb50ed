"""Watching and handing over the scored stream: console preview, row writers
and callers' own functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.udf import typed_udf, word_count
from postflow.plans.common import current
from postflow.session import fresh_dir, read_table, ship_library, stream_table
from postflow.sinks.documents import JsonLinesWriter, deliver
from postflow.sources import topic as tp
from postflow.streaming import jobs
from postflow.streaming.runner import run_batches

TOPIC = "topic_messages"


def scored_messages(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Valid messages scored as the sentiment job scores them."""
    return jobs.score_messages(tp.decode(messages).where("reason IS NULL"), lexicon)


def console_preview(spark: SparkSession, data_dir: str, rows_per_batch: int = 20) -> DataFrame:
    """Print each micro-batch of scored messages untruncated (update mode).

    Returns the scored messages the preview shows, computed over the topic.
    """
    lexicon = read_table(spark, data_dir, "lexicon")

    def batch(df: DataFrame, batch_id: int) -> None:
        scored_messages(df, lexicon).show(rows_per_batch, truncate=False)
    run_batches(stream_table(spark, data_dir, TOPIC), batch, fresh_dir(spark, "console_preview"), output_mode="update")
    return scored_messages(read_table(spark, data_dir, TOPIC), lexicon)


def foreach_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand every scored message to a row writer opened per partition and batch.

    The writer stores JSON lines per (batch, partition); the rows it received
    are read back.
    """
    ship_library(spark)
    base = fresh_dir(spark, "foreach_delivery")
    lexicon = read_table(spark, data_dir, "lexicon")

    def batch(df: DataFrame, batch_id: int) -> None:
        deliver(scored_messages(df, lexicon), JsonLinesWriter(base + "/rows"), batch_id)
    run_batches(stream_table(spark, data_dir, TOPIC), batch, base + "/checkpoint")
    schema = ("partition int, offset bigint, id bigint, tweet string, tweet_datetime string, processed_text string, "
              "polarity double, subjectivity double, sentiment string, tags array<string>")
    return spark.read.schema(schema).json(base + "/rows/*/*.jsonl")


def user_function_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's typed function (here: word count) over current post texts."""
    ship_library(spark)
    words = typed_udf(word_count, "int")
    return current(spark, data_dir).select("id", words(F.col("text")).alias("n_words"))
