"""Approximate aggregates from mergeable sketches, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import text as tx, times
from postflow.plans.common import current, posts, scored

# Accuracy settings: HLL with 2^16 registers has a relative standard error
# of about 0.4%; the frequent-items sketch tracking 10,000 items bounds the
# count error near 0.05% of all (post, tag) pairs.
HLL_LG_K = 16
TOP_K_TRACKED = 10000
QUANTILE_ACCURACY = 10000
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def top_hashtags_approx(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most used hashtags with estimated counts (frequent-items sketch)."""
    tags = current(spark, data_dir).select(F.explode(tx.hashtags("text")).alias("tag"))
    top = tags.agg(F.expr(f"approx_top_k(tag, {k}, {TOP_K_TRACKED})").alias("top"))
    return top.select(F.posexplode("top").alias("i", "t")).select(
        (F.col("i") + 1).cast("int").alias("rank"), F.col("t.item").alias("tag"),
        F.col("t.count").cast("bigint").alias("n_est"))


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per (day, language) and per day over all languages.

    Per-language HLL sketches are kept and unioned into the day's total, so
    days (or any other groups) merge without re-reading the posts.
    """
    p = posts(spark, data_dir).select(F.to_date(times.parse_platform_time("created_at")).alias("day"), "lang",
                                      F.col("user.id").alias("uid")).where("day IS NOT NULL")
    sk = p.groupBy("day", "lang").agg(F.hll_sketch_agg("uid", HLL_LG_K).alias("sk"))
    per_lang = sk.select("day", "lang", F.hll_sketch_estimate("sk").alias("n_authors_est"))
    per_day = sk.groupBy("day").agg(F.hll_union_agg("sk").alias("sk")).select(
        "day", F.lit("ALL").alias("lang"), F.hll_sketch_estimate("sk").alias("n_authors_est"))
    return per_lang.unionByName(per_day)


def polarity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate polarity quantiles per language (values that occur in the data)."""
    # A filter on the polarity would score each text twice; the quantiles leave out null anyway.
    s = scored(spark, data_dir, ["lang"])
    q = s.groupBy("lang").agg(F.percentile_approx("polarity", QUANTILES, QUANTILE_ACCURACY).alias("v"))
    return q.select("lang", F.posexplode("v").alias("i", "value")).select(
        "lang", F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"), "value")


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per language (HLL sketch); 0 for a language without words."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    words = cur.select("lang", F.explode_outer(tx.letter_tokens(tx.clean_standard("text"))).alias("w"))
    return words.groupBy("lang").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("w", HLL_LG_K)).alias("n_words_est"))
