"""Text features: terms, hashed term counts and TF-IDF, in long form.

Long form (one row per post and term or bucket) keeps all work in Spark SQL:
term frequencies aggregate on the post key (already the data's partitioning
after the current-post merge), document frequencies shuffle once by term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import clean_standard, letter_tokens


def post_terms(df: DataFrame, key: str = "id", text: str = "text") -> Column:
    """Lower-cased letter runs of the standard-cleaned text."""
    return letter_tokens(clean_standard(F.col(text)))


def bucket_of(term: Column, n_buckets: int) -> Column:
    """Hash bucket of a term in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(term), F.lit(n_buckets)).cast("int")


def tf_idf(pairs: DataFrame, key: str, feature: str, n_docs: Column) -> DataFrame:
    """TF, DF, IDF = ln((N+1)/(DF+1)) and TF-IDF per (key, feature) pair occurrence rows."""
    tf = pairs.groupBy(key, feature).agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy(feature).agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((n_docs + F.lit(1)) / (F.col("df") + F.lit(1)))
    return (tf.join(df, feature).withColumn("idf", idf)
            .withColumn("tfidf", F.col("tf") * F.col("idf")))


def hashed_vectors(long: DataFrame, key: str) -> DataFrame:
    """Per key, sorted bucket indices with their counts and TF-IDF weights."""
    g = long.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("bucket", "tf", "tfidf"))).alias("_v"))
    return g.select(key, F.col("_v.bucket").alias("indices"),
                    F.transform("_v.tf", lambda x: x.cast("double")).alias("tf"),
                    F.col("_v.tfidf").alias("tfidf"))
