"""Jobs over raw listener lines: loads, archives, schema discovery, landing
statistics, deletions and set operations with the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import records, times
from postflow.operators.current import earliest_per_key
from postflow.plans.common import current, posts
from postflow.session import fresh_dir, read_table
from postflow.sinks.tables import KeyedTable
from postflow.sources import topic as tp
from postflow.sources import typed
from postflow.sources.feed import classify_lines, deleted_ids, is_object, post_lines

ENGAGEMENT_COLUMNS = ["user_id", "user", "tweet_id", "tweet", "created_at", "lang",
                      "retweet_count", "favorites_count"]


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def engagement_rows(lines: DataFrame) -> DataFrame:
    """One engagement row per tweet id, from its earliest landed line."""
    p = post_lines(lines, keep=["file_name", "line_no", "landed_at"])
    first = earliest_per_key(p, ["id"], ["landed_at", "file_name", "line_no"])
    return first.select(
        F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("user"),
        F.col("id").alias("tweet_id"), F.col("text").alias("tweet"),
        times.parse_platform_time("created_at").alias("created_at"), "lang", "retweet_count",
        F.col("favorite_count").alias("favorites_count"))


def load_engagement(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                    table: str = "twitter_tweets", props: dict[str, str] | None = None) -> DataFrame:
    """Load engagement rows into a relational table without duplicate tweet ids.

    With ``jdbc_url`` the rows go through Spark's batched JDBC writer (keys
    already present are skipped); without it, into a keyed Parquet table.
    """
    rows = engagement_rows(feed_lines(spark, data_dir))
    if jdbc_url:
        from postflow.sinks.jdbc import append_new, read_table as jdbc_read
        append_new(spark, rows, jdbc_url, table, ["tweet_id"], props)
        return jdbc_read(spark, jdbc_url, table, props).select(*ENGAGEMENT_COLUMNS)
    t = KeyedTable(spark, fresh_dir(spark, table), ["tweet_id"], ["tweet_id"])
    return t.upsert(rows).select(*ENGAGEMENT_COLUMNS)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write engagement rows as headed CSV (overwrite) and read them back as text."""
    out = fresh_dir(spark, "engagement_csv")
    rows = engagement_rows(feed_lines(spark, data_dir))
    rows.write.mode("overwrite").option("header", "true").options(**records.CSV_WRITE_OPTIONS).csv(out)
    return spark.read.option("header", "true").options(**records.CSV_READ_OPTIONS).csv(out)


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every JSON-object line unchanged as a document ``{tweet: line}``."""
    c = classify_lines(feed_lines(spark, data_dir))
    docs = c.where(is_object(F.col("_v"))).select("file_name", "line_no", F.col("line").alias("tweet"))
    out = fresh_dir(spark, "raw_archive")
    docs.write.mode("append").json(out)
    return spark.read.schema("file_name string, line_no bigint, tweet string").json(out)


def feed_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each top-level key occurs, is null, or holds an object."""
    c = classify_lines(feed_lines(spark, data_dir)).where(is_object(F.col("_v")))
    kv = c.select(F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")))
    return kv.groupBy(F.col("key").alias("field")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.is_variant_null("value")).alias("n_null"),
        F.count_if(F.startswith(F.schema_of_variant("value"), F.lit("OBJECT"))).alias("n_object"))


def typed_feed_table(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Write all JSON objects of the feed as one typed table and list the fields they have.

    Beside the table lie the lines that are no objects and the number of rows written per landed file.
    """
    base = state or fresh_dir(spark, "typed_feed")
    c = classify_lines(feed_lines(spark, data_dir)).persist()
    try:
        records = c.where(is_object(F.col("_v")))
        typed.write_typed(records, "_v", ["file_name", "line_no", "landed_at"], base + "/records")
        c.where(~is_object(F.col("_v"))).select("file_name", "line_no", "landed_at", "line").write.mode(
            "overwrite").parquet(base + "/rejected_lines")
        (spark.read.schema("file_name string").parquet(base + "/records").groupBy("file_name")
         .agg(F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(base + "/file_counts"))
        typed.field_report(records, "_v", "landed_at").write.mode("overwrite").parquet(base + "/fields")
    finally:
        c.unpersist()
    return spark.read.parquet(base + "/fields")


def landing_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: line kinds, landing time and lateness of the file."""
    c = classify_lines(feed_lines(spark, data_dir))
    receipt = F.when(F.col("kind") == "post",
                     times.epoch_millis_to_ts(F.try_variant_get(F.col("_v"), "$.timestamp_ms", "string")))
    g = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("kind") == k).alias(name) for k, name in
          [("post", "n_posts"), ("limit", "n_limit"), ("delete", "n_delete"), ("invalid", "n_invalid")]],
        F.max("landed_at").alias("landed_at"), F.max(receipt).alias("last_receipt"))
    return g.withColumn("delay_seconds", times.whole_seconds_between(F.col("landed_at"), F.col("last_receipt")))


def undeleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current archive, in full, after removing every post named by a deletion notice.

    The archive is a keyed table; the ids applied are recorded beside it.
    Running the deletion again changes nothing.
    """
    base = fresh_dir(spark, "archive")
    archive = KeyedTable(spark, base + "/posts", ["id"], ["received_at"])
    archive.upsert(current(spark, data_dir))
    notices = deleted_ids(feed_lines(spark, data_dir)).distinct()
    notices.write.mode("append").parquet(base + "/applied_deletions")
    return archive.delete(notices)


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts that deletion notices leave in the archive."""
    return undeleted_posts(spark, data_dir).select("id", "received_at", "text")


def union_post_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids and texts from archive, listener files and topic, duplicates kept."""
    a = posts(spark, data_dir).select(F.lit("archive").alias("source"), "id", "text")
    lst = post_lines(feed_lines(spark, data_dir), keep=[]).select(F.lit("listener").alias("source"), "id", "text")
    t = tp.post_messages(read_table(spark, data_dir, "topic_messages")).select(
        F.lit("topic").alias("source"), "id", "text")
    return a.unionByName(lst).unionByName(t)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each post id occurs in archive, listener files and topic, and with how many different texts."""
    rows = union_post_sources(spark, data_dir).where("id IS NOT NULL")
    # Copies of a text are counted before anything is shuffled by id alone.
    texts = rows.groupBy("id", "text").agg(
        *[F.count_if(F.col("source") == s).alias(f"n_{s}") for s in ("archive", "listener", "topic")])
    return texts.groupBy("id").agg(
        *[F.sum(f"n_{s}").alias(f"n_{s}") for s in ("archive", "listener", "topic")], F.count("text").alias("n_texts"))


def archive_minus_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows whose post id never appears in a listener post line."""
    ids = post_lines(feed_lines(spark, data_dir), keep=[]).select("id")
    return posts(spark, data_dir).join(ids, "id", "left_anti").select("id", "received_at")
