"""Broker messages: validate envelopes and decode their fields.

Messages arrive in the broker's row shape (``key, value, topic, partition,
offset, timestamp, timestampType``) whether they come from the Kafka source or
from a Parquet stand-in. An envelope is ``{"tweet": ..., "date_time": ...}``
where ``tweet`` is either a post object with a string ``text`` or the text
itself, and the stamp may also be under ``tweet_datetime``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.feed import has_key, is_object, parsed, type_at
from postflow.functions.times import parse_iso_instant

REASONS = ["null_value", "bad_utf8", "bad_json", "not_object", "no_tweet"]


def subscribed(spark: SparkSession, servers: str, topics: str, starting: str = "earliest",
               options: dict[str, str] | None = None) -> DataFrame:
    """A stream of the messages of Kafka topics (comma-separated); needs Spark's Kafka connector.

    ``starting`` holds for the first start only; later ones go on from the checkpoint.
    """
    return (spark.readStream.format("kafka").options(**(options or {}))
            .option("kafka.bootstrap.servers", servers).option("subscribe", topics)
            .option("startingOffsets", starting).load())


def subscribed_folders(spark: SparkSession, root: str, topics: list[str]) -> DataFrame:
    """A stream of ``topic, key, value`` from topics kept as folders below ``root``, one folder a batch.

    Stands in for :func:`subscribed` where topics are published to files. Folders of other topics are not read.
    """
    files = spark.readStream.schema("key binary, value binary").parquet(f"{root}/{{{','.join(topics)}}}/batch_id=*")
    return files.select(F.element_at(F.split("_metadata.file_path", "/"), -3).alias("topic"), "key", "value")


def decode(messages: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed value), ``reason`` (NULL when valid) and ``raw``."""
    text = F.col("value").cast("string")
    utf8_ok = F.is_valid_utf8(text)
    df = messages.withColumn("_v", F.when(utf8_ok, parsed(text)))
    v = F.col("_v")
    tweet_type = type_at(v, "$.tweet")
    tweet_ok = F.coalesce(
        (tweet_type == "STRING")
        | (F.startswith(tweet_type, F.lit("OBJECT")) & (type_at(v, "$.tweet.text") == "STRING")),
        F.lit(False))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(~utf8_ok, "bad_utf8")
              .when(v.isNull(), "bad_json")
              .when(~is_object(v), "not_object")
              .when(~tweet_ok, "no_tweet"))
    return (df.withColumn("reason", reason)
              .withColumn("raw", F.make_valid_utf8(text))
              .withColumn("_tweet_is_object", F.coalesce(F.startswith(tweet_type, F.lit("OBJECT")), F.lit(False))))


def envelope_stamp(v: Column) -> Column:
    """The producer's stamp: ``date_time``, else ``tweet_datetime``, as text."""
    return F.coalesce(F.try_variant_get(v, "$.date_time", "string"),
                      F.try_variant_get(v, "$.tweet_datetime", "string"))


def message_fields(decoded: DataFrame) -> DataFrame:
    """Valid messages of :func:`decode` with ``id, tweet, tweet_datetime``."""
    v = F.col("_v")
    obj = F.col("_tweet_is_object")
    return (decoded.where(F.col("reason").isNull())
            .withColumn("id", F.when(obj, F.try_variant_get(v, "$.tweet.id", "bigint")))
            .withColumn("tweet", F.when(obj, F.try_variant_get(v, "$.tweet.text", "string"))
                        .otherwise(F.try_variant_get(v, "$.tweet", "string")))
            .withColumn("tweet_datetime", envelope_stamp(v)))


def post_messages(messages: DataFrame) -> DataFrame:
    """Messages whose tweet is an object with ``id`` and a string ``text``.

    Adds ``id`` (bigint), ``text``, ``created`` (ISO-8601 instant) and ``date_time``.
    """
    d = decode(messages)
    v = F.col("_v")
    ok = F.col("reason").isNull() & F.col("_tweet_is_object") & has_key(v, "$.tweet.id")
    return (d.where(ok)
            .withColumn("id", F.try_variant_get(v, "$.tweet.id", "bigint"))
            .withColumn("text", F.try_variant_get(v, "$.tweet.text", "string"))
            .withColumn("created", parse_iso_instant(F.try_variant_get(v, "$.tweet.created_at", "string")))
            .withColumn("date_time", envelope_stamp(v)))


def object_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is UTF-8 text holding one JSON object."""
    text = F.col("value").cast("string")
    return (messages.withColumn("_v", F.when(F.is_valid_utf8(text), parsed(text)))
            .where(is_object(F.col("_v"))))
