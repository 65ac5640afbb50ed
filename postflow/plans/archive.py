"""Jobs over the post archive: the current-post merge, cleaning, scoring and
row-level transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions import records, text as tx, times
from postflow.functions.geo import first_vertex, haversine_km
from postflow.operators.sampling import keyed_sample, replacement_sample
from postflow.plans.common import current, posts, scored
from postflow.schemas import POST_COLUMNS
from postflow.session import fresh_dir
from postflow.sinks.tables import KeyedTable


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into one current row per post id (latest capture) and
    upsert it into a keyed table; reruns leave the table unchanged."""
    table = KeyedTable(spark, fresh_dir(spark, "current_posts"), ["id"], ["received_at"])
    return table.upsert(current(spark, data_dir)).select(*POST_COLUMNS)


def clean_text_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard cleaning of every current post's text."""
    return current(spark, data_dir).select("id", tx.clean_standard("text").alias("clean_text"))


def clean_text_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original cleaner's steps, for comparison with old results."""
    return current(spark, data_dir).select("id", tx.clean_compat("text").alias("clean_text"))


SCORED_COLUMNS = ["id", "text", "processed_text", "polarity", "subjectivity", "sentiment", "tags"]


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current post and store the results table for dashboards."""
    out = fresh_dir(spark, "scored_posts")
    scored(spark, data_dir).select(*SCORED_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def hashtag_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean polarity per (hashtag, sentiment label)."""
    s = scored(spark, data_dir).where("text IS NOT NULL")
    return (s.select(F.explode("tags").alias("tag"), "sentiment", "polarity")
            .groupBy("tag", "sentiment")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("polarity").alias("avg_polarity")))


def upper_case_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select("id", F.upper("text").alias("upper_text"))


def split_space_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per piece between single spaces, empty pieces kept."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    return cur.select("id", F.posexplode(tx.split_spaces("text")).alias("position", "piece"))


def character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every code point over current post texts."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    chars = cur.select(tx.code_points("text").alias("chars"))
    # Each text lists its distinct characters once more, so only sums per character are held and shuffled.
    seen = chars.select(F.explode(F.array(F.struct(F.lit(1).alias("n"), F.lit(0).alias("posts"), "chars"), F.struct(
        F.lit(0).alias("n"), F.lit(1).alias("posts"), F.array_distinct("chars").alias("chars")))).alias("s"))
    return (seen.select("s.n", "s.posts", F.explode("s.chars").alias("ch"))
            .groupBy("ch").agg(F.sum("n").alias("n"), F.sum("posts").alias("n_posts"))
            .select(tx.code_point("ch").alias("code_point"), "ch", "n", "n_posts"))


def hyphenated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author display names containing '-', with their number of authors."""
    p = posts(spark, data_dir).select(F.col("user.name").alias("name"), F.col("user.id").alias("uid"))
    return (p.where(F.col("name").contains("-")).groupBy("name")
            .agg(F.countDistinct("uid").alias("n_authors")))


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author profiles (every field equal, NULL equal to NULL)."""
    return (posts(spark, data_dir).select(
        F.col("user.id").alias("user_id"), "user.id_str", "user.name", "user.screen_name",
        "user.location", "user.description", "user.followers_count").distinct())


def authors_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct handles grouped by their upper-cased first character."""
    h = (posts(spark, data_dir).select(F.col("user.screen_name").alias("h"))
         .where("h IS NOT NULL").distinct())
    g = (h.groupBy(F.upper(F.substring("h", 1, 1)).alias("initial"))
         .agg(F.array_sort(F.collect_list("h")).alias("handles")))
    return g.select("initial", "handles", F.size("handles").cast("bigint").alias("n"))


def post_ids_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct post ids per author.

    Pairs are de-duplicated first (a shuffle on the pair, map-side combined),
    so each list is built from distinct ids only; a hot author's list is as
    long as its distinct posts, which the result requires.
    """
    pairs = posts(spark, data_dir).select(F.col("user.id").alias("user_id"), "id").distinct()
    g = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("id")).alias("post_ids"))
    return g.select("user_id", "post_ids", F.size("post_ids").cast("bigint").alias("n_posts"))


def engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("retweet_count").cast("bigint").alias("total_retweets"),
        F.sum("favorite_count").cast("bigint").alias("total_favorites"))


def engagement_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return (current(spark, data_dir).groupBy(F.col("user.id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum("retweet_count").cast("bigint").alias("retweets"),
                 F.sum("favorite_count").cast("bigint").alias("favorites")))


def latest_posts_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most recently received current posts, whole."""
    w = Window.orderBy(F.col("received_at").desc(), F.col("id").desc())
    top = current(spark, data_dir).orderBy(F.col("received_at").desc(), F.col("id").desc()).limit(n)
    return top.select(F.row_number().over(w).alias("rank"), "id", "received_at",
                      F.col("user.screen_name").alias("screen_name"), "text")


def keyed_sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the current posts, chosen by a hash of the id (seed '9')."""
    cur = current(spark, data_dir)
    return keyed_sample(cur, "id", seed="9", fraction=0.5).select("id", "received_at", "text")


def replacement_sample_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """About nine copies of every current post, drawn with replacement."""
    cur = current(spark, data_dir).select("id", "text")
    return replacement_sample(cur, rate=9.0, seed=9)


def top_authors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most active authors with their share of all current posts."""
    cur = current(spark, data_dir)
    counts = cur.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.max_by("user.screen_name", F.struct("received_at", "id")).alias("screen_name"))
    total = cur.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("n_posts").desc(), "user_id").limit(n)
    w = Window.orderBy(F.col("n_posts").desc(), "user_id")
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "screen_name", "n_posts",
                      (F.col("n_posts") / total).alias("share"))


def place_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, authors and mean polarity per tagged place."""
    s = scored(spark, data_dir, ["place", "user"]).where("place IS NOT NULL")
    v = first_vertex(F.col("place"))
    return (s.groupBy(F.col("place.id").alias("place_id"))
            .agg(F.max("place.name").alias("place_name"),
                 F.max(v).alias("_v"),
                 F.count(F.lit(1)).alias("n_posts"),
                 F.countDistinct("user.id").alias("n_authors"),
                 F.avg(F.when(F.col("text").isNotNull(), F.col("polarity"))).alias("avg_polarity"))
            .select("place_id", "place_name", F.get("_v", 0).alias("lon"), F.get("_v", 1).alias("lat"),
                    "n_posts", "n_authors", "avg_polarity"))


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(spark, data_dir).select(
        "id", "created_at", times.parse_platform_time("created_at").alias("created_ts"))


def author_record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook's flat outgoing record and its length in code points."""
    rec = records.flat_record(F.col("user.id_str"), F.col("created_at"), F.col("text"))
    return (current(spark, data_dir).select("id", rec.alias("record"))
            .withColumn("record_length", F.length("record").cast("int")))


DELIMITED_FIELDS = ["id_str", "created_at", "text", "description", "followers_count",
                    "location", "favorite_count", "retweet_count"]


def _search_fields(cur: DataFrame) -> list:
    return [F.col("user.id_str").alias("id_str"), F.col("created_at"), F.col("text"),
            F.col("user.description").alias("description"),
            F.col("user.followers_count").cast("string").alias("followers_count"),
            F.col("user.location").alias("location"),
            F.col("favorite_count").cast("string").alias("favorite_count"),
            F.col("retweet_count").cast("string").alias("retweet_count")]


def delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode search fields as quoted ';'-separated lines and parse them back."""
    cur = current(spark, data_dir)
    fields = cur.select("id", *_search_fields(cur))
    line = records.encode_delimited(*[F.col(c) for c in DELIMITED_FIELDS])
    ddl = ", ".join(f"{c} string" for c in DELIMITED_FIELDS)
    back = fields.select("id", records.decode_delimited(line, ddl).alias("r"))
    return back.select("id", *[F.col("r").getField(c).alias(c) for c in DELIMITED_FIELDS])


def search_delimited_export(spark: SparkSession, data_dir: str, term: str = "vexora",
                            cap: int = 700) -> DataFrame:
    """Newest current posts containing ``term``, capped, as ';'-terminated records."""
    t = term.lower()
    cur = current(spark, data_dir)
    toks = tx.track_tokens("text")
    hit = cur.where(F.exists(toks, lambda x: (x == F.lit(t)) | (x == F.lit("#" + t))))
    ts = times.parse_platform_time("created_at")
    order = [ts.desc_nulls_last(), F.col("id").desc()]
    top = hit.orderBy(*order).limit(cap)
    w = Window.orderBy(times.parse_platform_time("created_at").desc_nulls_last(), F.col("id").desc())
    rec = records.terminated_record(*[c for c in _search_fields(cur)])
    return top.select(F.row_number().over(w).alias("rank"), "id", rec.alias("record"))


def encode_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current post as a JSON message, with nulls kept."""
    cur = current(spark, data_dir)
    return cur.select("id", records.to_json_keep_nulls(F.struct(*POST_COLUMNS)).alias("json"))


def describe_post_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the post archive (an inspection step)."""
    fields = posts(spark, data_dir).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), True) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, nullable boolean")


def sql_view_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per language through a temporary SQL view, dropped afterwards."""
    name = "current_posts_view"
    current(spark, data_dir).createOrReplaceTempView(name)
    try:
        out = spark.sql(f"""
            SELECT lang, count(*) AS n_posts,
                   count_if(place IS NOT NULL) AS n_with_place,
                   count_if(extended_tweet IS NOT NULL) AS n_long
            FROM {name} GROUP BY lang""")
    finally:
        # The query's plan already holds the view's definition, so it stays
        # valid after the name is dropped.
        spark.catalog.dropTempView(name)
    return out


def geo_radius_posts(spark: SparkSession, data_dir: str, lat: float = 45.7640, lon: float = 4.8357,
                     radius_km: float = 10.0) -> DataFrame:
    """Current posts whose place's first vertex lies within ``radius_km``."""
    v = first_vertex(F.col("place"))
    c = (current(spark, data_dir).select("id", F.col("place.name").alias("place_name"), v.alias("_v"))
         .where(F.col("_v").isNotNull())
         .select("id", "place_name", F.get("_v", 0).alias("lon"), F.get("_v", 1).alias("lat")))
    d = haversine_km(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon"))
    return c.withColumn("distance_km", d).where(F.col("distance_km") <= radius_km)
