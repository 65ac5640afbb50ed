"""Feature and model jobs: hashed TF-IDF vectors, the review classifier and
its streaming use, clustering and topic models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions import text as tx
from postflow.operators import features as ft
from postflow.operators import language as lg
from postflow.operators import models as md
from postflow.plans.common import current
from postflow.session import fresh_dir, read_table, shared_dir, stream_table
from postflow.sinks.tables import read_batches
from postflow.sources import topic as tp
from postflow.streaming.jobs import MESSAGE_KEY
from postflow.streaming.runner import run_batches
from postflow.sinks.tables import write_batch

N_BUCKETS = 6000


def hashed_tf_vectors(spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Per post: hashed term counts in ``n_buckets`` buckets, then IDF-weighted."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    n_docs = cur.agg(F.count(F.lit(1))).scalar()
    pairs = cur.select("id", F.explode(ft.post_terms(cur)).alias("term")).select(
        "id", ft.bucket_of(F.col("term"), n_buckets).alias("bucket"))
    return ft.hashed_vectors(ft.tf_idf(pairs, "id", "bucket", n_docs), "id")


def _train_rows(reviews: DataFrame) -> DataFrame:
    return reviews.where("label IS NOT NULL AND review_id % 5 <> 0")


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled reviews (id mod 5 <> 0), label held-out and unlabelled ones.

    The fitted pipeline is saved for the streaming classifier.
    """
    r = read_table(spark, data_dir, "film_reviews")
    lexicon = read_table(spark, data_dir, "lexicon")
    model = md.fit_classifier(_train_rows(r), lexicon, ["review_id"])
    model.write().overwrite().save(fresh_dir(spark, "review_classifier"))
    target = r.where("review_id % 5 = 0 OR label IS NULL")
    return md.apply_classifier(model, target, lexicon, ["review_id"], ["review_id"])


def in_language(df: DataFrame, text_col: str, key_cols: list[str], stop_words: DataFrame, lang: str) -> DataFrame:
    """Rows in whose text ``lang``'s stop words (``word, lang``) outnumber those of every other language."""
    words = df.select(*key_cols, F.explode(tx.letter_tokens(F.col(text_col))).alias("word"))
    votes = words.join(stop_words, "word").groupBy(*key_cols, "lang").agg(F.count(F.lit(1)).alias("n"))
    won = votes.groupBy(*key_cols).agg(F.max(F.when(F.col("lang") == lang, F.col("n"))).alias("mine"),
                                       F.max(F.when(F.col("lang") != lang, F.col("n"))).alias("other"))
    return df.join(won.where("mine > coalesce(other, 0)"), key_cols, "left_semi")


def classify_french_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label French posts of the topic stream with the review-trained classifier.

    A message is French when French stop words outnumber those of every other
    language in its text. The model is fitted on all labelled reviews, saved,
    loaded and applied per micro-batch.
    """
    from pyspark.ml import PipelineModel
    base = fresh_dir(spark, "classify_french")
    r = read_table(spark, data_dir, "film_reviews").where("label IS NOT NULL")
    lexicon, stop_words = (read_table(spark, data_dir, name) for name in ("lexicon", "stop_words"))
    md.fit_classifier(r, lexicon, ["review_id"]).write().overwrite().save(base + "/model")
    model = PipelineModel.load(base + "/model")

    def batch(df: DataFrame, batch_id: int) -> None:
        messages = tp.message_fields(tp.decode(df)).select(*MESSAGE_KEY, "id", "tweet")
        french = in_language(messages, "tweet", MESSAGE_KEY, stop_words, "fr")
        write_batch(md.apply_classifier(model, french, lexicon, MESSAGE_KEY, ["partition", "offset", "id", "tweet"],
                                        "tweet"), base + "/labels", batch_id)
    run_batches(stream_table(spark, data_dir, "topic_messages"), batch, base + "/checkpoint")
    return read_batches(spark, base + "/labels", "partition int, offset bigint, id bigint, tweet string, "
                                                  "label string, score double")


def topic_clusters(spark: SparkSession, data_dir: str, k: int = 8, top: int = 10) -> DataFrame:
    """K-means clusters of current posts by TF-IDF, each with its top terms."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    # Fitting reads the terms several times over; stored, each text is cleaned once.
    shared_dir(spark)
    docs = cur.select("id", ft.post_terms(cur).alias("terms")).checkpoint().where(F.size("terms") > 0)
    assigned = md.kmeans_clusters(docs, "terms", k=k).select("id", "cluster").checkpoint()
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    weights = ft.tf_idf(docs.select("id", F.explode("terms").alias("term")), "id", "term", n_docs)
    per = (weights.join(assigned, "id").groupBy("cluster", "term").agg(F.sum("tfidf").alias("weight")))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_posts"))
    w = Window.partitionBy("cluster").orderBy(F.col("weight").desc(), "term")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .join(sizes, "cluster").select("cluster", "n_posts", "rank", "term", "weight"))


def topic_model(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """LDA topics of current posts: each post's mixture with its main topic's terms."""
    cur = current(spark, data_dir).where("text IS NOT NULL")
    shared_dir(spark)
    docs = cur.select("id", ft.post_terms(cur).alias("terms")).checkpoint()
    topics, mixes = md.lda_topics(docs, "id", "terms", read_table(spark, data_dir, "stop_words"), k=k)
    top_terms = topics.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term", "weight"))).alias("_t"))
    top_terms = top_terms.select("topic", F.transform("_t", lambda x: F.struct(x.term.alias("term"),
                                                                             x.weight.alias("weight"))).alias("topic_terms"))
    m = mixes.select("id", "mixture", F.array_position("mixture", F.array_max("mixture")).alias("_p"))
    m = m.select("id", "mixture", (F.col("_p") - 1).cast("int").alias("topic"),
                 F.array_max("mixture").alias("topic_weight"))
    return m.join(F.broadcast(top_terms), "topic", "left").select("id", "topic", "topic_weight", "mixture",
                                                                  "topic_terms")


def detect_post_language(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Languages of posts that lack one, learnt from the others; every fifth post is held out to check them.

    The model is saved to ``model_dir`` (by default a new folder) for use on new posts, and the saved one is applied.
    """
    cur = current(spark, data_dir).select("id", "lang", "text")
    known = F.coalesce(F.col("lang") != "und", F.lit(False))
    model_dir = model_dir or fresh_dir(spark, "language_model")
    lg.fit_languages(cur.where(known & (F.col("id") % 5 != 0))).write().overwrite().save(model_dir)
    found = lg.detect_language(PipelineModel.load(model_dir), cur.where(~known | (F.col("id") % 5 == 0)))
    return found.select("id", "lang", "predicted_lang", "confidence")
