"""Models: a review classifier, clustering and topic models (Spark MLlib).

The classifier is multinomial Naive Bayes over the sentiment terms of a text:
each lexicon term found in the standard-cleaned text, marked when a negator
or intensifier precedes it (``!bien``, ``+bon``). The model learns how much
each marked term says about the label, instead of trusting the lexicon's
fixed scores. Fitting sums integer counts per class, which is exact in any
order, so the model -- and every prediction -- does not depend on how the
data is partitioned. A saved model applies to tables and to the micro-batches of a
stream, given the lexicon it was fitted with.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import clean_standard, letter_tokens
from postflow.operators.features import bucket_of
from postflow.operators.sentiment import marked_hits_sql, with_lexicon
from postflow.session import shared_dir

POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"


def with_sentiment_terms(df: DataFrame, text_col: str, lexicon: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add ``_terms``: the marked sentiment terms of ``text_col``. ``key_cols`` identify the rows."""
    df, entries = with_lexicon(df, text_col, key_cols, lexicon)
    tokens = letter_tokens(clean_standard(F.coalesce(F.col(text_col), F.lit(" "))))
    found = df.withColumn("_tok", tokens).withColumn(
        "_ent", F.transform("_tok", lambda t: F.try_element_at(entries, t)))
    return found.withColumn("_terms", F.expr(marked_hits_sql("_tok", "_ent"))).drop("_tok", "_ent", "_lexicon")


def fit_classifier(labelled: DataFrame, lexicon: DataFrame, key_cols: list[str], text_col: str = "text",
                   label_col: str = "label", n_features: int = 1 << 16, smoothing: float = 1.0) -> PipelineModel:
    """Fit on rows labelled POSITIVE or NEGATIVE: marked sentiment terms, hashed counts, Naive Bayes."""
    train = with_sentiment_terms(labelled, text_col, lexicon, key_cols).withColumn(
        "_label", F.when(F.col(label_col) == POSITIVE, 1.0).otherwise(0.0))
    return Pipeline(stages=[
        HashingTF(inputCol="_terms", outputCol="_features", numFeatures=n_features),
        NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial",
                   smoothing=smoothing, probabilityCol="_probability", rawPredictionCol="_raw",
                   predictionCol="_prediction"),
    ]).fit(train)


def apply_classifier(model: PipelineModel, df: DataFrame, lexicon: DataFrame, key_cols: list[str], keep: list[str],
                     text_col: str = "text") -> DataFrame:
    """``keep`` columns plus ``label`` and ``score`` (probability of POSITIVE).

    ``lexicon`` is the one that the model was fitted with.
    """
    p = model.transform(with_sentiment_terms(df, text_col, lexicon, key_cols))
    score = F.get(vector_to_array("_probability"), 1)
    return p.select(*keep, F.when(score >= 0.5, POSITIVE).otherwise(NEGATIVE).alias("label"),
                    score.alias("score"))


def kmeans_clusters(docs: DataFrame, tokens_col: str, k: int = 8, seed: int = 7,
                    n_features: int = 1 << 12) -> DataFrame:
    """Cluster documents by TF-IDF of their tokens; adds ``cluster``."""
    tf = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=n_features).transform(docs)
    vec = IDF(inputCol="_tf", outputCol="_tfidf").fit(tf).transform(tf)
    model = KMeans(featuresCol="_tfidf", predictionCol="cluster", k=k, seed=seed, maxIter=20).fit(vec)
    return model.transform(vec).drop("_tf", "_tfidf")


def lda_topics(docs: DataFrame, key: str, tokens_col: str, stop_words: DataFrame, k: int = 6, seed: int = 11,
               n_buckets: int = 1 << 16, max_iter: int = 15) -> tuple[DataFrame, DataFrame]:
    """Fit LDA on term counts; returns (topic terms, document mixtures).

    All terms but the stop words (column ``word``) count, hashed into ``n_buckets``
    buckets, so the model's size does not depend on the vocabulary. A bucket is
    reported as its most frequent term. Topic terms: ``topic, rank, term, weight``.
    Mixtures: ``key`` plus ``mixture`` (array of topic weights, all 0 for a text without terms).
    """
    words = (docs.select(key, F.explode(tokens_col).alias("term"))
             .join(stop_words.select(F.col("word").alias("term")).distinct(), "term", "left_anti")
             .withColumn("bucket", bucket_of(F.col("term"), n_buckets)))
    held = words.groupBy(key).agg(F.collect_list(F.col("bucket").cast("string")).alias("_buckets"))
    bags = docs.select(key).join(held, key, "left").select(
        key, F.coalesce("_buckets", F.array().cast("array<string>")).alias("_buckets"))
    counts = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(n_buckets)], inputCol="_buckets", outputCol="_counts").transform(bags)
    # Every iteration draws its texts from the whole table, so the counts are stored and not made again each time.
    shared_dir(docs.sparkSession)
    counts = counts.select(key, "_counts").checkpoint()
    model = LDA(featuresCol="_counts", k=k, seed=seed, maxIter=max_iter, optimizer="online",
                topicDistributionCol="_mix").fit(counts)
    described = (model.describeTopics(10)
                 .select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "tw"))
                 .select("topic", (F.col("rank") + 1).alias("rank"), F.col("tw.termIndices").alias("bucket"),
                         F.col("tw.termWeights").alias("weight")))
    names = (words.join(F.broadcast(described.select("bucket").distinct()), "bucket", "left_semi")
             .groupBy("bucket", "term").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("bucket").agg(F.max_by("term", F.struct("n", "term")).alias("term")))
    return described.join(names, "bucket").drop("bucket"), model.transform(counts).select(
        key, vector_to_array("_mix").alias("mixture"))
