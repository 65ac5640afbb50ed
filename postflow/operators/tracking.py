"""Tracking rules: which posts match which rules.

A rule's ``value`` holds space-separated terms; ``#term`` means the hashtag.
A plain term matches a post token equal to it or to ``#term``; a ``#term``
matches only that token. ``any`` needs one term, ``all`` needs every term.
Optional conditions: the post's language, a circle around a point (the
place's first vertex must lie inside) and a cap on results, which keeps the
newest matches.

Matching is an equi-join of post tokens with rule term keys, not a product of
posts and rules. The rule side is small and broadcast, so the post side keeps
its partitioning and is never shuffled for the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.geo import first_vertex, haversine_km
from postflow.functions.text import NOT_WS, WS, track_tokens
from postflow.functions import times
from postflow.session import shared_dir

# Largest rule set broadcast to every task.
BROADCAST_RULES_LIMIT = 100_000


def rule_terms(rules: DataFrame) -> DataFrame:
    """``rule_id, term, key, n_terms``: one row per token a term accepts."""
    value = F.lower(F.regexp_replace("value", f"^[{WS}]+|[{WS}]+$", ""))
    terms = rules.select("rule_id", F.array_distinct(F.split(value, f"[{WS}]+")).alias("terms"))
    t = terms.select("rule_id", F.size("terms").alias("n_terms"), F.explode("terms").alias("term"))
    keys = F.when(F.col("term").startswith("#"), F.array("term")).otherwise(
        F.array(F.col("term"), F.concat(F.lit("#"), F.col("term"))))
    return t.select("rule_id", "n_terms", "term", F.explode(keys).alias("key"))


def _small(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``df`` when its row count is within ``limit``."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def term_matches(docs: DataFrame, keys: list[str], rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., rule_id, keep...`` for every doc whose text satisfies a rule's terms.

    ``docs`` needs ``keys`` and ``text``; ``rules`` needs ``rule_id, value, match_mode``. The columns
    ``keep`` travel with the matches, so they needn't be joined again; they should be small.
    """
    needed = F.when(F.col("match_mode") == "all", F.col("n_terms")).when(F.col("match_mode") == "any", 1)
    rt = rule_terms(rules).join(rules.select("rule_id", "match_mode"), "rule_id")
    rt = _small(rt.select("rule_id", "term", "key", needed.alias("_needed")), BROADCAST_RULES_LIMIT)
    toks = docs.select(*keys, *keep, F.explode(F.array_distinct(track_tokens("text"))).alias("key"))
    per = toks.join(rt, "key").groupBy(*keys, "rule_id").agg(
        F.size(F.collect_set("term")).alias("_k"), F.first("_needed").alias("_needed"),
        *[F.first(c).alias(c) for c in keep])
    return per.where("_k >= _needed").select(*keys, "rule_id", *keep)


def circle_holds(vertex: str) -> Column:
    """Whether a rule's circle, if it has one, holds a ``[lon, lat]`` vertex."""
    dist = haversine_km(F.col("geo_lat"), F.col("geo_lon"), F.get(vertex, 1), F.get(vertex, 0))
    return F.col("geo_lat").isNull() | F.coalesce(dist <= F.col("radius_km"), F.lit(False))


def condition_matches(docs: DataFrame, keys: list[str], rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Term matches that also satisfy each rule's language and circle.

    ``docs`` needs ``keys, text, lang, place``; ``rules`` the rule columns. ``keep`` as in :func:`term_matches`.
    """
    d = docs.withColumn("_v", first_vertex(F.col("place")))
    m = term_matches(d, keys, rules, ("_v", *dict.fromkeys(["lang", *keep])))
    r = _small(rules.select("rule_id", F.col("lang").alias("_rlang"), "geo_lat", "geo_lon", "radius_km"),
               BROADCAST_RULES_LIMIT)
    lang_ok = F.col("_rlang").isNull() | (F.col("_rlang") == F.col("lang"))
    return m.join(r, "rule_id").where(lang_ok & circle_holds("_v")).select(*keys, "rule_id", *keep)


def cap_newest(matches: DataFrame, rules: DataFrame, created_at: str = "created_at") -> DataFrame:
    """Keep each capped rule's newest matches (by parsed time, NULLs last, then id).

    ``matches`` needs ``rule_id, id`` and ``created_at``. The ranking filter
    carries the largest cap as a literal, so Spark ranks partially before the
    shuffle and a popular rule's matches never meet in one task whole.
    """
    caps = _small(rules.select("rule_id", "max_results"), BROADCAST_RULES_LIMIT)
    kmax = rules.agg(F.max("max_results")).first()[0]
    m = matches.join(caps, "rule_id")
    uncapped = m.where("max_results IS NULL")
    if kmax is None:
        return uncapped.drop("max_results")
    w = Window.partitionBy("rule_id").orderBy(times.parse_platform_time(created_at).desc_nulls_last(),
                                              F.col("id").desc())
    capped = (m.where("max_results IS NOT NULL").withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= F.lit(int(kmax))).where(F.col("_rn") <= F.col("max_results"))
              .drop("_rn"))
    return uncapped.unionByName(capped).drop("max_results")


def accompanying_terms(docs: DataFrame, rules: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``rule_id, term, n_matched, n_new, lift``: the terms of each rule's matches.

    A doc is eligible for a rule if it meets the rule's language and circle. ``n_matched`` counts matches
    with the term, ``n_new`` the other eligible docs with it; ``lift`` says how much more frequent it is among
    the matches than among all eligible docs. Links, stop words and what the rule already accepts are no terms.

    Eligible docs are counted once per language, not once per rule; only docs with a place meet the circles.
    Every doc also carries the empty term, whose counts are the totals.
    """
    shared_dir(docs.sparkSession)
    words = F.array_distinct(track_tokens(F.regexp_replace("text", f"http{NOT_WS}+", "")))
    held = docs.select("id", "lang", first_vertex(F.col("place")).alias("_v"),
                       F.concat(words, F.array(F.lit(""))).alias("terms"))
    per_lang = held.select("lang", F.explode("terms").alias("term")).groupBy("lang", "term").agg(
        F.count(F.lit(1)).alias("n"))
    anywhere = per_lang.groupBy("term").agg(F.sum("n").alias("n"))
    conditions = rules.select("rule_id", F.col("lang").alias("_rlang"), "geo_lat", "geo_lon", "radius_km")
    circles = _small(conditions.where("geo_lat IS NOT NULL"), BROADCAST_RULES_LIMIT)
    inside = held.where("_v IS NOT NULL").join(
        circles, circle_holds("_v") & (F.col("_rlang").isNull() | (F.col("_rlang") == F.col("lang"))))

    matched = (condition_matches(docs, ["id"], rules).join(held.select("id", "terms"), "id")
               .select("rule_id", F.explode("terms").alias("term"))
               .groupBy("rule_id", "term").agg(F.count(F.lit(1)).alias("n_matched"))
               .join(conditions.select("rule_id", "_rlang", F.col("geo_lat").isNotNull().alias("_circle")), "rule_id")
               .checkpoint())
    counts = [
        matched.where("NOT _circle AND _rlang IS NULL").join(anywhere, "term"),
        matched.where("NOT _circle").join(per_lang.withColumnRenamed("lang", "_rlang"), ["_rlang", "term"]),
        matched.where("_circle").join(
            inside.select("rule_id", F.explode("terms").alias("term")).groupBy("rule_id", "term").agg(
                F.count(F.lit(1)).alias("n")), ["rule_id", "term"]),
    ]
    both = reduce(DataFrame.unionByName, [c.select("rule_id", "term", "n_matched", "n") for c in counts]).checkpoint()
    totals = both.where("term = ''").select("rule_id", F.col("n_matched").alias("_m"), F.col("n").alias("_n"))
    known = rule_terms(rules).select("rule_id", F.col("key").alias("term"))
    stop = stop_words.select(F.lower("word").alias("term")).distinct()
    return (both.where("term != ''").join(known, ["rule_id", "term"], "left_anti").join(stop, "term", "left_anti")
            .join(totals, "rule_id")
            .select("rule_id", "term", "n_matched", (F.col("n") - F.col("n_matched")).alias("n_new"),
                    ((F.col("n_matched") / F.col("_m")) / (F.col("n") / F.col("_n"))).alias("lift")))
