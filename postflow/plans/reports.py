"""Reports over current and scored posts: dashboard tables, daily mixes,
sessions, reach, co-occurrence, mentions, links and emoji."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions import text as tx, times
from postflow.operators.current import latest_per_key
from postflow.operators.sessions import sessions
from postflow.plans.common import current, posts, scored
from postflow.session import fresh_dir, read_table
from postflow.sinks.tables import KeyedTable

LABELS = ["Negative", "Neutral", "Positive"]

# Largest term list (rows) joined by broadcast; larger lists use a shuffle join.
BROADCAST_TERMS_LIMIT = 1_000_000


def _label_counts(df: DataFrame, group: list[str]) -> DataFrame:
    """Counts per label as three rows per group (zeros kept), plus the group total."""
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("sentiment") == lab).alias(f"_{lab}") for lab in LABELS])
    stack = "stack(3, " + ", ".join(f"'{lab}', _{lab}" for lab in LABELS) + ") AS (sentiment, n)"
    return agg.select(*group, "_total", F.expr(stack))


def dashboard_topic_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag with the number of current posts carrying it."""
    cur = current(spark, data_dir)
    return (cur.select(F.explode(tx.hashtags("text")).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n_posts")))


def dashboard_topic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag and UTC hour: posts by label and mean scores."""
    s = scored(spark, data_dir, ["created_at"])
    s = (s.withColumn("_t", times.parse_platform_time("created_at")).where("_t IS NOT NULL")
         .select(F.explode("tags").alias("tag"), F.date_trunc("hour", "_t").alias("hour"),
                 "sentiment", "polarity", "subjectivity"))
    return (s.groupBy("tag", "hour").agg(
        F.count_if(F.col("sentiment") == "Positive").alias("n_positive"),
        F.count_if(F.col("sentiment") == "Neutral").alias("n_neutral"),
        F.count_if(F.col("sentiment") == "Negative").alias("n_negative"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity")))


def _terms(cur: DataFrame) -> DataFrame:
    return cur.select("id", F.explode(tx.letter_tokens(tx.clean_standard("text"))).alias("term"))


def dashboard_term_frequencies(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n most frequent terms of current posts, stop words left out."""
    stop = read_table(spark, data_dir, "stop_words").select(F.col("word").alias("term")).distinct()
    terms = _terms(current(spark, data_dir)).join(stop, "term", "left_anti")
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), "term").limit(n)
    w = Window.orderBy(F.col("n").desc(), "term")
    return top.select(F.row_number().over(w).alias("rank"), "term", "n")


def hourly_counts_zero_fill(spark: SparkSession, data_dir: str,
                            start: dt.datetime = dt.datetime(2024, 3, 4),
                            end: dt.datetime = dt.datetime(2024, 4, 1)) -> DataFrame:
    """Posts per UTC hour over [start, end), hours without posts as zero."""
    n_hours = int((end - start).total_seconds() // 3600)
    start_ts = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    hours = spark.range(n_hours).select(
        (start_ts + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour"))
    t = times.parse_platform_time("created_at")
    counts = (current(spark, data_dir).select(F.date_trunc("hour", t).alias("hour"))
              .where("hour IS NOT NULL").groupBy("hour").agg(F.count(F.lit(1)).alias("n_posts")))
    return (hours.join(counts, "hour", "left")
            .select("hour", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts")))


def sentiment_share_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label within each language, all three labels listed."""
    s = scored(spark, data_dir, ["lang"]).where("text IS NOT NULL AND lang IS NOT NULL")
    c = _label_counts(s, ["lang"])
    return c.select("lang", "sentiment", F.col("n").cast("bigint").alias("n_posts"),
                    (F.col("n") / F.col("_total")).alias("share"))


def _day(col="created_at"):
    return F.to_date(times.parse_platform_time(col))


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (UTC day, language) and the language's share of the day."""
    c = (current(spark, data_dir).select(_day().alias("day"), "lang").where("day IS NOT NULL")
         .groupBy("day", "lang").agg(F.count(F.lit(1)).alias("n_posts")))
    return c.withColumn("share", F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy("day")))


def retweet_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet share per day and mean favourites of original posts."""
    cur = current(spark, data_dir).select(_day().alias("day"), "text", "favorite_count").where("day IS NOT NULL")
    rt = F.coalesce(F.col("text").startswith("RT @"), F.lit(False))
    return (cur.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(rt).alias("n_retweets"),
        F.avg(F.when(~rt, F.col("favorite_count"))).alias("avg_favorites_original"))
        .select("day", "n_posts", "n_retweets", (F.col("n_retweets") / F.col("n_posts")).alias("retweet_share"),
                "avg_favorites_original"))


def user_activity_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each author's posts separated by gaps over ``gap_minutes``."""
    cur = (current(spark, data_dir)
           .select(F.col("user.id").alias("user_id"), times.parse_platform_time("created_at").alias("t"))
           .where("t IS NOT NULL"))
    return sessions(cur, "user_id", "t", gap_minutes * 60)


def user_reach_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """The sessions of :func:`user_activity_sessions` with the followers that their posts reached, added up."""
    cur = current(spark, data_dir).select(
        F.col("user.id").alias("user_id"), times.parse_platform_time("created_at").alias("t"),
        F.col("user.followers_count").alias("reach"))
    return sessions(cur.where("t IS NOT NULL"), "user_id", "t", gap_minutes * 60, sums=("reach",))


def followers_reach_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors per hashtag and the sum of their latest follower counts."""
    followers = latest_per_key(
        posts(spark, data_dir).select(F.col("user.id").alias("user_id"), "received_at",
                                      F.col("user.followers_count").alias("followers")),
        ["user_id"], ["received_at", "followers"]).select("user_id", "followers")
    uses = (current(spark, data_dir)
            .select(F.col("user.id").alias("user_id"), F.explode(tx.hashtags("text")).alias("tag"))
            .distinct())
    return (uses.join(followers, "user_id", "left").groupBy("tag")
            .agg(F.countDistinct("user_id").alias("n_authors"), F.sum("followers").cast("bigint").alias("reach")))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and tokens hitting a lexicon term, per language.

    Tokens are exploded and matched against the term list with a join, so the
    lexicon may be of any size: it is broadcast only when its row count is
    within ``BROADCAST_TERMS_LIMIT``, else both sides shuffle on the word. The
    per-post counts group on the post id, which is how current posts are
    already partitioned, so the broadcast plan adds no shuffle.
    """
    terms = (read_table(spark, data_dir, "lexicon").where("kind = 'term' AND word IS NOT NULL")
             .select("word").distinct().withColumn("_hit", F.lit(1)))
    if terms.limit(BROADCAST_TERMS_LIMIT + 1).count() <= BROADCAST_TERMS_LIMIT:
        terms = F.broadcast(terms)
    cur = current(spark, data_dir).where("text IS NOT NULL")
    words = cur.select("id", "lang", F.explode_outer(tx.letter_tokens(tx.clean_standard("text"))).alias("word"))
    per = (words.join(terms, "word", "left").groupBy("id", "lang")
           .agg(F.count("word").alias("nt"), F.count("_hit").alias("nh")))
    return (per.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("nh") > 0).alias("n_posts_hit"),
        F.sum("nt").cast("bigint").alias("n_tokens"), F.sum("nh").cast("bigint").alias("n_hits"))
        .withColumn("hit_rate", F.when(F.col("n_tokens") > 0, F.col("n_hits") / F.col("n_tokens"))))


def sentiment_drift_by_user(spark: SparkSession, data_dir: str,
                            split: dt.datetime = dt.datetime(2024, 3, 18), min_posts: int = 3) -> DataFrame:
    """Authors whose mean polarity changed between the two halves of the period."""
    s = scored(spark, data_dir, ["user", "created_at"]).where("text IS NOT NULL")
    s = s.withColumn("_t", times.parse_platform_time("created_at")).where("_t IS NOT NULL")
    first = F.col("_t") < F.lit(split.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    g = (s.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count_if(first).alias("n_first"), F.count_if(~first).alias("n_second"),
        F.avg(F.when(first, F.col("polarity"))).alias("avg_first"),
        F.avg(F.when(~first, F.col("polarity"))).alias("avg_second")))
    return (g.where((F.col("n_first") >= min_posts) & (F.col("n_second") >= min_posts))
            .withColumn("drift", F.col("avg_second") - F.col("avg_first")))


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of retweets and favourites between a post's first and last capture."""
    g = posts(spark, data_dir).groupBy("id").agg(
        F.countDistinct("received_at").alias("n_captures"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
        F.min_by("retweet_count", "received_at").alias("_r0"), F.max_by("retweet_count", "received_at").alias("_r1"),
        F.min_by("favorite_count", "received_at").alias("_f0"), F.max_by("favorite_count", "received_at").alias("_f1"))
    return (g.where("n_captures >= 2")
            .select("id", "n_captures", "first_at", "last_at",
                    (F.col("_r1") - F.col("_r0")).alias("retweet_growth"),
                    (F.col("_f1") - F.col("_f0")).alias("favorite_growth")))


PROFILE_FIELDS = ["screen_name", "name", "location", "description", "followers_count"]


def user_profiles(posts_df: DataFrame) -> DataFrame:
    """Each author's latest profile with first and last sighting and post count."""
    u = posts_df.select(F.col("user.id").alias("user_id"), "id", "received_at",
                        *[F.col(f"user.{f}").alias(f) for f in PROFILE_FIELDS])
    order = F.struct("received_at", "followers_count", "id")
    g = u.groupBy("user_id").agg(
        F.max_by(F.struct(*PROFILE_FIELDS), order).alias("_p"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"),
        F.countDistinct("id").alias("n_posts"))
    return g.select("user_id", *[F.col(f"_p.{f}").alias(f) for f in PROFILE_FIELDS],
                    "first_seen", "last_seen", "n_posts")


def user_profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author dimension, upserted into a table keyed by user_id."""
    table = KeyedTable(spark, fresh_dir(spark, "user_profiles"), ["user_id"], ["last_seen"])
    return table.upsert(user_profiles(posts(spark, data_dir)))


def tag_pairs(tags) -> F.Column:
    """Unordered pairs (a < b) of a sorted distinct tag array."""
    n = F.size(tags)
    return F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1))),
        lambda i: F.transform(F.slice(tags, i + 2, F.greatest(n - i - 1, F.lit(1))),
                              lambda b: F.struct(F.get(tags, i).alias("tag_a"), b.alias("tag_b")))))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of hashtags used together, with the number of posts carrying both."""
    cur = current(spark, data_dir).select(tx.hashtags("text").alias("tags")).where(F.size("tags") >= 2)
    pairs = cur.select(F.explode(tag_pairs(F.col("tags"))).alias("p")).select("p.tag_a", "p.tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per handle, split into retweet markers and other mentions."""
    cur = current(spark, data_dir).select("id", tx.mentions("text").alias("m"),
                                          tx.retweet_handle("text").alias("rt"))
    per_post = (cur.select("id", "rt", F.explode("m").alias("handle"))
                .groupBy("id", "handle").agg(F.count(F.lit(1)).alias("k"),
                                             F.max(F.col("rt") == F.col("handle")).alias("is_rt")))
    return per_post.groupBy("handle").agg(
        F.sum("k").cast("bigint").alias("n_mentions"),
        F.count_if(F.col("is_rt")).alias("n_retweets"),
        F.count(F.lit(1)).alias("n_posts"))


def url_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and linking posts per host."""
    per_post = (current(spark, data_dir).select("id", F.explode(tx.link_hosts("text")).alias("host"))
                .groupBy("id", "host").agg(F.count(F.lit(1)).alias("k")))
    return per_post.groupBy("host").agg(F.sum("k").cast("bigint").alias("n_links"),
                                        F.count(F.lit(1)).alias("n_posts"))


def emoji_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per emoji code point and the share of posts using it."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    total = cur.agg(F.count(F.lit(1))).scalar()
    per_post = (cur.select("id", F.explode(tx.emoji_points("text")).alias("emoji"))
                .groupBy("id", "emoji").agg(F.count(F.lit(1)).alias("k")))
    g = per_post.groupBy("emoji").agg(F.sum("k").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_posts"))
    return g.select(tx.code_point("emoji").alias("code_point"), "emoji", "n", "n_posts",
                    (F.col("n_posts") / total).alias("post_share"))


def notebook_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of hashtag-bearing tokens as the notebook's tokenizer cuts them."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    toks = cur.select(F.explode(tx.notebook_tokens("text")).alias("tag"))
    return toks.where(tx.bears_hashtag("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF, DF and TF-IDF per (post, term), terms from standard-cleaned text."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    n_docs = cur.agg(F.count(F.lit(1))).scalar()
    tf = _terms(cur).groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((n_docs + F.lit(1)) / (F.col("df") + F.lit(1)))
    return (tf.join(df, "term").withColumn("idf", idf)
            .select("id", "term", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")))
