"""Jobs that apply the feed's tracking rules to posts and listener lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import times
from postflow.functions.records import to_json_keep_nulls
from postflow.operators.tracking import accompanying_terms, cap_newest, condition_matches, term_matches
from postflow.plans.common import current
from postflow.plans.nightly import merge_archive
from postflow.session import fresh_dir, read_table
from postflow.sinks.tables import read_batches
from postflow.sinks.topic import as_records, publish
from postflow.sources.feed import post_lines
from postflow.sources.topic import post_messages


def _rules(spark: SparkSession, data_dir: str, active_only: bool = True) -> DataFrame:
    r = read_table(spark, data_dir, "track_rules")
    return r.where("active") if active_only else r


def track_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rule, post) pairs for every active rule: terms, language, circle and cap."""
    rules = _rules(spark, data_dir)
    cur = current(spark, data_dir).select("id", "text", "lang", "place", "created_at")
    m = condition_matches(cur, ["id"], rules, keep=("created_at",))
    return cap_newest(m, rules).select("rule_id", "id")


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, distinct authors and newest match per rule, all rules, no cap."""
    rules = _rules(spark, data_dir, active_only=False)
    cur = current(spark, data_dir).select("id", "text", "lang", "place", "created_at",
                                          F.col("user.id").alias("user_id"))
    m = condition_matches(cur, ["id"], rules, keep=("user_id", "created_at"))
    agg = m.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_posts"),
                                   F.countDistinct("user_id").alias("n_authors"),
                                   F.max(times.parse_platform_time("created_at")).alias("newest"))
    return (rules.select("rule_id", "active").join(agg, "rule_id", "left")
            .select("rule_id", "active", F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
                    F.coalesce("n_authors", F.lit(0)).alias("n_authors"), "newest"))


def rule_first_match_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule and post language, the first post it matched since it was added, and how long that took."""
    rules = _rules(spark, data_dir, active_only=False)
    cur = current(spark, data_dir).select("id", "text", "lang", "place", times.parse_platform_time("created_at").alias("at"))
    added = rules.select("rule_id", "created_at")
    m = condition_matches(cur.where("at IS NOT NULL"), ["id"], rules, keep=("lang", "at")).join(added, "rule_id")
    first = m.where("at >= created_at").groupBy("rule_id", "lang").agg(
        F.min(F.struct("at", "id")).alias("first"), F.first("created_at").alias("created_at"))
    return first.select("rule_id", "lang", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at"),
                        times.whole_seconds_between(F.col("first.at"), F.col("created_at")).alias("delay_seconds"))


def suggest_rule_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that accompany each active rule's matches, with the posts that each would add to them."""
    cur = current(spark, data_dir).where("text IS NOT NULL").select("id", "text", "lang", "place")
    return accompanying_terms(cur, _rules(spark, data_dir), read_table(spark, data_dir, "stop_words"))


def rule_language_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (active rule, post language) with its number of term matches, zeros kept."""
    rules = _rules(spark, data_dir)
    cur = current(spark, data_dir).select("id", "text", "lang")
    counts = (term_matches(cur.where("lang IS NOT NULL"), ["id"], rules, keep=("lang",))
              .groupBy("rule_id", "lang").agg(F.count(F.lit(1)).alias("n")))
    grid = rules.select("rule_id").crossJoin(cur.where("lang IS NOT NULL").select("lang").distinct())
    return (grid.join(counts, ["rule_id", "lang"], "left")
            .select("rule_id", "lang", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_posts")))


def envelope(id_text, text, created_at, stamp) -> F.Column:
    """The producer's message: the post's id, text and time with an arrival stamp."""
    tweet = F.struct(id_text.alias("id"), text.alias("text"), created_at.alias("created_at"))
    return to_json_keep_nulls(F.struct(tweet.alias("tweet"), stamp.alias("date_time")))


def produce_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listener posts matching an active rule, wrapped and published."""
    rules = _rules(spark, data_dir)
    lines = post_lines(read_table(spark, data_dir, "feed_lines"), keep=["file_name", "line_no"])
    keys = ["file_name", "line_no"]
    m = condition_matches(lines, keys, rules)
    ids = m.groupBy(*keys).agg(F.array_sort(F.collect_list("rule_id")).alias("rule_ids"))
    stamp = times.print_second(times.epoch_millis_to_ts(F.col("timestamp_ms")))
    out = lines.join(ids, keys).select(
        *keys, envelope(F.col("id").cast("string"), F.col("text"), F.col("created_at"), stamp).alias("value"),
        "rule_ids")
    topic_dir = fresh_dir(spark, "topics", "tweets_stream")
    publish(as_records(out, value=F.col("value")), "parquet", {}, path=topic_dir)
    return out


def republish_lost_posts(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Publish the tracked posts that archive or listener files hold but the topic never carried; return them.

    What was published lies in the folder ``state``. A run that is given the folder of an earlier one, finished or
    broken off, publishes only what is still missing.
    """
    base = state or fresh_dir(spark, "republish")
    archive = merge_archive(spark, read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "feed_lines"), base)
    carried = post_messages(read_table(spark, data_dir, "topic_messages")).select("id")
    topic_dir = f"{base}/topics/tweets_stream"
    sent = read_batches(spark, topic_dir, "key binary, value binary").select(
        F.get_json_object(F.col("value").cast("string"), "$.tweet.id").cast("bigint").alias("id"))
    lost = archive.read().join(carried.unionByName(sent), "id", "left_anti")
    matched = condition_matches(lost, ["id"], _rules(spark, data_dir)).groupBy("id").agg(
        F.array_sort(F.collect_list("rule_id")).alias("rule_ids"))
    value = envelope(F.col("id").cast("string"), F.col("text"), F.col("created_at"), times.print_second("received_at"))
    run = fresh_dir(spark, "republish_runs")
    lost.join(matched, "id").select("id", value.alias("value"), "rule_ids").write.parquet(run)
    rows = spark.read.parquet(run)
    publish(as_records(rows, value=F.col("value")), "parquet", {}, path=f"{topic_dir}/batch_id={run.rpartition('/')[2]}")
    return rows
