"""Streaming jobs over landed listener files: fan-outs, place loads and the
incremental archive ingest.

They keep their progress and tables in the folder ``state``. Given the folder of an earlier
run, they go on from there; by default they start afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.session import fresh_dir, stream_table
from postflow.sinks.tables import KeyedTable, read_batches
from postflow.sources import topic as tp
from postflow.streaming import jobs

FEED = "feed_lines"


def _published(spark: SparkSession, topic_dir: str, ddl: str) -> DataFrame:
    recs = read_batches(spark, topic_dir)
    return recs.select(F.from_json(F.col("value").cast("string"), ddl).alias("r")).select("r.*")


def stream_hashtags(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Hashtag fan-out of tracked listener posts, published to its own topic."""
    base = state or fresh_dir(spark, "stream_hashtags")
    rows = jobs.hashtag_pieces(stream_table(spark, data_dir, FEED))
    jobs.publish_batches(rows, base + "/topic", base + "/checkpoint")
    return _published(spark, base + "/topic",
                      "file_name string, line_no bigint, position int, user_name string, created_at string, "
                      "user_location string, user_screen_name string, namespace string, tag string")


def stream_tokens(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Token fan-out of every listener post, published to a second topic."""
    base = state or fresh_dir(spark, "stream_tokens")
    rows = jobs.token_pieces(stream_table(spark, data_dir, FEED))
    jobs.publish_batches(rows, base + "/topic", base + "/checkpoint")
    return _published(spark, base + "/topic",
                      "file_name string, line_no bigint, position int, tweet string, created_at string, "
                      "user_name string, user_screen_name string, user_location string")


def consume_fanout_topics(spark: SparkSession, data_dir: str, state: str | None = None,
                          topics: tuple[str, ...] = ("hashtags", "tokens")) -> DataFrame:
    """Messages and posts per author of each fan-out topic, read as one stream after both were published."""
    base = state or fresh_dir(spark, "fanout")
    for topic, rows in (("hashtags", jobs.hashtag_pieces), ("tokens", jobs.token_pieces)):
        jobs.publish_batches(rows(stream_table(spark, data_dir, FEED)), f"{base}/topics/{topic}", f"{base}/{topic}")
    jobs.author_counts_stream(tp.subscribed_folders(spark, base + "/topics", list(topics)), base + "/counts",
                              base + "/checkpoint")
    return jobs.author_counts(spark, base + "/counts")


def stream_places(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Place rows of landed posts appended per batch to a table."""
    base = state or fresh_dir(spark, "stream_places")
    jobs.places_stream(spark, stream_table(spark, data_dir, FEED, max_files_per_trigger=1), base + "/places",
                       base + "/batches", base + "/checkpoint")
    return read_batches(spark, base + "/places").select(*jobs.PLACE_COLUMNS)


def incremental_file_ingest(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Merge landed listener files into the post archive, each file once.

    Files that wait together are merged together, since every merge rewrites the parts of the archive that it changes.
    """
    base = state or fresh_dir(spark, "ingest")
    jobs.ingest_stream(spark, stream_table(spark, data_dir, FEED), base + "/archive",
                       base + "/quarantine", base + "/checkpoint")
    t = KeyedTable(spark, base + "/archive", ["id"], ["landed_at", "file_name", "line_no"], descending=False)
    return t.read().select(*jobs.INGEST_COLUMNS)
