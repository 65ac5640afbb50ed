"""Streaming jobs over broker messages and landed listener files.

Each job takes a streaming DataFrame (Kafka source, or a file stream in the
same row shape), a checkpoint location and output folders, and runs with
``foreachBatch`` so that every write is keyed by the batch id and a replayed
batch overwrites its own output instead of adding rows twice. The
transformations are the same functions the batch jobs use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import text as tx
from postflow.functions.records import to_json_keep_nulls
from postflow.operators.current import earliest_per_key
from postflow.operators.sentiment import score_text
from postflow.sinks.documents import write_documents
from postflow.sinks.tables import KeyedTable, read_batches, write_batch
from postflow.sources import feed, topic as tp
from postflow.sources.envelope import typed_envelopes
from postflow.streaming.runner import run_batches

SENTIMENT_COLUMNS = ["partition", "offset", "id", "tweet", "tweet_datetime", "processed_text",
                     "polarity", "subjectivity", "sentiment", "tags"]
QUARANTINE_COLUMNS = ["partition", "offset", "reason", "raw"]
MESSAGE_KEY = ["topic", "partition", "offset"]


def score_messages(decoded_valid: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Scored documents of valid messages (see :func:`postflow.sources.topic.message_fields`).

    For tables and micro-batches, not for a streaming DataFrame.
    """
    s = score_text(tp.message_fields(decoded_valid), "tweet", lexicon, MESSAGE_KEY)
    return s.withColumn("tags", tx.hashtags("tweet")).select(*SENTIMENT_COLUMNS)


def sentiment_stream(messages: DataFrame, lexicon: DataFrame, documents: str | None, quarantine: str, checkpoint: str,
                     processing_time: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None):
    """The main job: decode, validate, clean, score and label each message.

    Valid messages become documents in ``documents``, one per (partition,
    offset); invalid ones go to ``quarantine`` with their reason. Both are
    written per batch id, so a restart after a failure rewrites, never repeats.
    ``fmt`` is the file format of the documents or, without a folder for them, the connector of a document store
    (see :func:`postflow.sinks.documents.write_documents`).
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        d = tp.decode(df).persist()
        try:
            write_documents(score_messages(d.where("reason IS NULL"), lexicon), ["partition", "offset"], batch_id,
                            fmt, documents, options)
            write_batch(d.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS), quarantine, batch_id)
        finally:
            d.unpersist()
    return run_batches(messages, batch, checkpoint, processing_time=processing_time)


ARCHIVE_FIELDS = {"user_id": "user.id", "screen_name": "user.screen_name", "followers_count": "user.followers_count",
                  "lang": "lang", "place_id": "place.id", "retweet_count": "retweet_count",
                  "favorite_count": "favorite_count"}


def enrich_stream(messages: DataFrame, lexicon: DataFrame, archive: KeyedTable, documents: str | None, checkpoint: str,
                  processing_time: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None):
    """Score each valid message and attach what ``archive``, one row per post id, knows of its post.

    Only the parts of the archive that a batch's ids fall into are read. Documents
    are written as in :func:`sentiment_stream`.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        scored = score_messages(tp.decode(df).where("reason IS NULL"), lexicon).select(
            "partition", "offset", "id", "polarity", "subjectivity", "sentiment").persist()
        try:
            known = archive.lookup(scored.select("id").dropna()).select(
                "id", F.lit(True).alias("in_archive"), *[F.col(c).alias(name) for name, c in ARCHIVE_FIELDS.items()])
            found = scored.join(known, "id", "left").select(
                "partition", "offset", "id", "polarity", "subjectivity", "sentiment",
                F.coalesce("in_archive", F.lit(False)).alias("in_archive"), *ARCHIVE_FIELDS)
            write_documents(found, ["partition", "offset"], batch_id, fmt, documents, options)
        finally:
            scored.unpersist()
    return run_batches(messages, batch, checkpoint, processing_time=processing_time)


DEDUPED_COLUMNS = ["id", "text", "created", "date_time", "partition", "offset"]


def delivered_posts(spark: SparkSession, path: str) -> KeyedTable:
    """Each post id once, from its earliest message."""
    return KeyedTable(spark, path, ["id"], ["timestamp", "partition", "offset"], descending=False)


def dedupe_stream(spark: SparkSession, messages: DataFrame, delivered: str, checkpoint: str,
                  processing_time: str | None = None):
    """Deliver each post id once, from its earliest message (timestamp, partition, offset).

    The delivered table is the de-duplication state. It is kept in parts by id, so a batch
    reads and changes only the parts that its own ids fall into, and a re-sent post changes nothing.
    """
    table = delivered_posts(spark, delivered)

    def batch(df: DataFrame, batch_id: int) -> None:
        table.merge(tp.post_messages(df).select(*DEDUPED_COLUMNS, "timestamp"))
    return run_batches(messages, batch, checkpoint, processing_time=processing_time)


#: Scores as exact numbers, so that sums don't depend on the order or the batches they are taken in.
EXACT = "decimal(18,16)"


def tag_hour_sums(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts and score sums per hashtag, hour and label; ``change`` says how often a post counts."""
    scored = score_text(posts, "text", lexicon, ["partition", "offset", "change"]).select(
        F.explode(tx.hashtags("text")).alias("tag"), F.date_trunc("hour", "created").alias("hour"), "sentiment", "change",
        *[(F.col(c).cast(EXACT) * F.col("change")).alias(c) for c in ("polarity", "subjectivity")])
    return scored.where("hour IS NOT NULL").groupBy("tag", "hour", "sentiment").agg(
        F.sum("change").alias("n"), F.sum("polarity").alias("polarity"), F.sum("subjectivity").alias("subjectivity"))


def tag_rollup_stream(spark: SparkSession, messages: DataFrame, lexicon: DataFrame, delivered: str, rollup: str,
                      checkpoint: str, processing_time: str | None = None):
    """Extend the hourly rollup of hashtags by each batch's new posts, each post id counted once.

    A batch appends sums of its own and leaves earlier ones alone. Where a message turns out to be
    earlier than the one that counted for its post, the old one is taken off and the new one added. The sums are written
    before the delivered posts that they follow from, and those carry the batch's number, so a
    batch that is repeated after a failure at any point counts once.
    """
    table = delivered_posts(spark, delivered)

    def batch(df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch():
            return
        posts = tp.post_messages(df).select(*DEDUPED_COLUMNS, "timestamp").persist()
        try:
            write_batch(tag_hour_sums(table.changes(posts), lexicon), rollup, batch_id)
            table.merge(posts, batch_id)
        finally:
            posts.unpersist()
    return run_batches(messages, batch, checkpoint, processing_time=processing_time)


def hourly_tags(sums: DataFrame) -> DataFrame:
    """The rollup's rows, from the sums of all batches or of :func:`rebuilt_tag_sums`."""
    return sums.groupBy("tag", "hour", "sentiment").agg(
        F.sum("n").alias("n_posts"), F.sum("polarity").alias("p"), F.sum("subjectivity").alias("s")).where(
        "n_posts > 0").select("tag", "hour", "sentiment", "n_posts",
                              (F.col("p").cast("double") / F.col("n_posts")).alias("avg_polarity"),
                              (F.col("s").cast("double") / F.col("n_posts")).alias("avg_subjectivity"))


def rebuilt_tag_sums(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The sums of the whole topic in one batch, to replace or check a rollup."""
    posts = earliest_per_key(tp.post_messages(messages), ["id"], ["timestamp", "partition", "offset"])
    return tag_hour_sums(posts.select(*DEDUPED_COLUMNS, F.lit(1).alias("change")), lexicon)


def windowed_sentiment_stream(messages: DataFrame, lexicon: DataFrame, table: str, checkpoint: str,
                              processing_time: str | None = None):
    """Hourly counts and polarity sums per label, by post time.

    Each batch appends its own partial sums, so messages days late still count in
    their hour and nothing written before is touched; :func:`hourly_sentiment` adds them up.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        scored = score_text(tp.post_messages(df), "text", lexicon, MESSAGE_KEY)
        write_batch(scored.groupBy(F.window("created", "1 hour").alias("w"), "sentiment")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("polarity").alias("polarity")), table, batch_id)
    return run_batches(messages, batch, checkpoint, processing_time=processing_time)


def hourly_sentiment(spark: SparkSession, table: str) -> DataFrame:
    """The hours of :func:`windowed_sentiment_stream` over all batches so far."""
    parts = read_batches(spark, table, "w struct<start:timestamp,end:timestamp>, sentiment string, n bigint, "
                                       "polarity double")
    return parts.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sentiment").agg(
        F.sum("n").alias("n_messages"), (F.sum("polarity") / F.sum("n")).alias("avg_polarity"))


def sliding_tag_counts_stream(messages: DataFrame, table: str, checkpoint: str, width: str = "1 hour",
                              slide: str = "15 minutes", processing_time: str | None = None):
    """Tag counts per sliding window; each batch appends its own, see :func:`sliding_tag_counts`."""
    def batch(df: DataFrame, batch_id: int) -> None:
        tags = tp.post_messages(df).select("created", F.explode(tx.hashtags("text")).alias("tag"))
        write_batch(tags.groupBy(F.window("created", width, slide).alias("w"), "tag").agg(
            F.count(F.lit(1)).alias("n")), table, batch_id)
    return run_batches(messages, batch, checkpoint, processing_time=processing_time)


def sliding_tag_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts of :func:`sliding_tag_counts_stream` over all batches so far."""
    parts = read_batches(spark, table, "w struct<start:timestamp,end:timestamp>, tag string, n bigint")
    return parts.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag").agg(
        F.sum("n").alias("n"))


def post_line_stream(lines: DataFrame) -> DataFrame:
    """Post lines of a landed-line stream, with ``file_name, line_no, landed_at`` kept."""
    return feed.post_lines(lines, keep=["file_name", "line_no", "landed_at"])


def pieces(posts: DataFrame) -> DataFrame:
    """One row per ASCII-white-space piece of the post's full text, with its position."""
    full = feed.full_text(F.col("text"), F.col("extended_tweet"))
    return posts.select("*", F.posexplode(tx.split_ascii_ws(full)).alias("position", "piece"))


def author_columns() -> list[Column]:
    return [F.col("user.name").alias("user_name"), F.col("user.screen_name").alias("user_screen_name"),
            F.col("user.location").alias("user_location")]


def publish_batches(stream: DataFrame, topic_dir: str, checkpoint: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None, processing_time: str | None = None):
    """Publish rows as unkeyed JSON records, batch by batch.

    ``fmt="kafka"`` with broker options writes to a topic; other formats write
    a folder in the broker's row shape, keyed by batch id.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rec = df.select(F.lit(None).cast("binary").alias("key"),
                        to_json_keep_nulls(F.struct(*[F.col(c) for c in df.columns])).cast("binary").alias("value"))
        if fmt == "kafka":
            rec.write.format("kafka").options(**(options or {})).save()
        else:
            write_batch(rec, topic_dir, batch_id, fmt)
    return run_batches(stream, batch, checkpoint, processing_time=processing_time)


def typed_archive_stream(messages: DataFrame, table: str, misfits: str, checkpoint: str,
                         processing_time: str | None = None):
    """Keep each message's envelope in typed columns, with what they can't hold in ``rest``.

    Messages with declared fields of another type are also listed in the table ``misfits``.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = typed_envelopes(df).persist()
        try:
            write_batch(rows, table, batch_id)
            write_batch(rows.where(F.size("misfits") > 0).select(
                *MESSAGE_KEY, F.concat(F.lit("wrong type: "), F.array_join("misfits", ", ")).alias("reason"), "rest"),
                misfits, batch_id)
        finally:
            rows.unpersist()
    return run_batches(messages, batch, checkpoint, processing_time=processing_time)


def author_counts_stream(messages: DataFrame, counts: str, checkpoint: str, processing_time: str | None = None):
    """Count the fan-out messages of each topic by author and source line; see :func:`author_counts`.

    ``messages`` has ``topic`` and ``value``, from one topic or several. Each batch appends its own counts.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        read = df.select("topic", F.from_json(F.col("value").cast("string"),
                                              "user_screen_name string, file_name string, line_no bigint").alias("m"))
        write_batch(read.select("topic", "m.*").groupBy("topic", "user_screen_name", "file_name", "line_no").agg(
            F.count(F.lit(1)).alias("n")), counts, batch_id)
    return run_batches(messages, batch, checkpoint, processing_time=processing_time)


def author_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Messages and distinct source lines per topic and author over all batches so far."""
    lines = read_batches(spark, counts).groupBy("topic", "user_screen_name", "file_name", "line_no").agg(F.sum("n").alias("n"))
    return lines.groupBy("topic", "user_screen_name").agg(
        F.sum("n").alias("n_messages"), F.count(F.lit(1)).alias("n_posts"))


def hashtag_pieces(lines: DataFrame, rule_tag: str = "#voltix") -> DataFrame:
    """Hashtag fan-out rows of tracked posts (their tokens include ``rule_tag``)."""
    p = post_line_stream(lines).where(F.array_contains(tx.track_tokens("text"), rule_tag.lower()))
    x = pieces(p).where(tx.is_hashtag_piece("piece"))
    return x.select("file_name", "line_no", F.col("position").cast("int").alias("position"),
                    F.col("user.name").alias("user_name"), "created_at",
                    F.col("user.location").alias("user_location"),
                    F.col("user.screen_name").alias("user_screen_name"),
                    F.lit("tweets").alias("namespace"), F.col("piece").alias("tag"))


def token_pieces(lines: DataFrame) -> DataFrame:
    """Token fan-out rows: every piece of every post line."""
    x = pieces(post_line_stream(lines))
    return x.select("file_name", "line_no", F.col("position").cast("int").alias("position"),
                    F.col("piece").alias("tweet"), "created_at", *author_columns())


PLACE_COLUMNS = ["file_name", "line_no", "id", "created_at", "text", "user_id", "user_name",
                 "user_screen_name", "place_id", "place_name", "vertex"]


def place_rows(lines: DataFrame) -> DataFrame:
    """Relational rows of classified lines (see :func:`postflow.sources.feed.classify_lines`) with a place object."""
    c = lines.where(F.col("kind") == "post")
    c = c.where(F.startswith(feed.type_at(F.col("_v"), "$.place"), F.lit("OBJECT")))
    c = c.select("file_name", "line_no", *feed.post_fields(F.col("_v")))
    from postflow.functions.geo import first_vertex
    return c.select("file_name", "line_no", "id", "created_at", "text", F.col("user.id").alias("user_id"),
                    F.col("user.name").alias("user_name"), F.col("user.screen_name").alias("user_screen_name"),
                    F.col("place.id").alias("place_id"), F.col("place.name").alias("place_name"),
                    first_vertex(F.col("place")).alias("vertex"))


def places_stream(spark: SparkSession, lines: DataFrame, table: str, batch_log: str, checkpoint: str,
                  jdbc: dict | None = None, processing_time: str | None = None):
    """Append place rows of each landed batch to a relational table.

    Each batch also records how many post lines each of its files had; lines are parsed once. With ``jdbc``
    (``url``, ``table``, ``props``) rows go through the JDBC writer, skipping
    keys already loaded; otherwise into ``table`` keyed by batch id.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        c = feed.classify_lines(df).persist()
        try:
            rows = place_rows(c)
            if jdbc:
                from postflow.sinks.jdbc import append_new
                append_new(spark, rows, jdbc["url"], jdbc["table"], ["file_name", "line_no"], jdbc.get("props"))
            else:
                write_batch(rows, table, batch_id)
            write_batch(c.groupBy("file_name").agg(F.count_if(F.col("kind") == "post").alias("n_posts")),
                        batch_log, batch_id)
        finally:
            c.unpersist()
    return run_batches(lines, batch, checkpoint, processing_time=processing_time)


INGEST_COLUMNS = ["id", "created_at", "text", "lang", "retweet_count", "favorite_count", "full_text",
                  "user_id", "screen_name", "place_id", "received_at", "file_name"]


def ingest_stream(spark: SparkSession, lines: DataFrame, archive: str, quarantine: str, checkpoint: str,
                  processing_time: str | None = None):
    """Merge landed listener files into the archive, each file once.

    Post lines are upserted by id, the earliest landed line winning; lines
    that are not JSON objects go to ``quarantine``; notices and other objects
    yield nothing. The file source's checkpoint records which files are done.
    """
    t = KeyedTable(spark, archive, ["id"], ["landed_at", "file_name", "line_no"], descending=False)

    def batch(df: DataFrame, batch_id: int) -> None:
        c = feed.classify_lines(df).persist()
        try:
            bad = c.where(~feed.is_object(F.col("_v"))).select("file_name", "line_no", "landed_at", "line")
            write_batch(bad, quarantine, batch_id)
            p = c.where("kind = 'post'").select("file_name", "line_no", "landed_at", *feed.post_fields(F.col("_v")))
            rows = p.select("id", "created_at", "text", "lang", "retweet_count", "favorite_count",
                            F.col("extended_tweet.full_text").alias("full_text"),
                            F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
                            F.col("place.id").alias("place_id"),
                            F.timestamp_millis(F.col("timestamp_ms").try_cast("bigint")).alias("received_at"),
                            "file_name", "line_no", "landed_at")
            t.upsert(rows)
        finally:
            c.unpersist()
    return run_batches(lines, batch, checkpoint, processing_time=processing_time)
