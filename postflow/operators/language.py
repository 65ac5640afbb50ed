"""Languages of short texts, learnt from texts whose language is known.

A text counts as the sequences of one to four characters in it, after links, mentions, hashtags,
digits and signs are gone. Words begin and end with a space, so short words such as articles are sequences of
their own. Multinomial Naive Bayes learns how often each language uses each sequence. Fitting sums whole numbers, so
the model doesn't depend on how the texts are partitioned. It takes any number of languages, is saved
and loaded like any ``PipelineModel``, and gives a text without letters the most frequent language.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import clean_standard

LENGTHS = (1, 2, 3, 4)


def with_characters(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_chars``, the characters that count; none for a null or empty text."""
    letters = F.lower(clean_standard(F.coalesce(F.col(text_col), F.lit(""))))
    return df.withColumn("_chars", F.when(letters != "", F.split(F.concat(F.lit(" "), letters, F.lit(" ")), "")).otherwise(
        F.array().cast("array<string>")))


def fit_languages(known: DataFrame, text_col: str = "text", lang_col: str = "lang", n_features: int = 1 << 18,
                  smoothing: float = 0.01) -> PipelineModel:
    """Learn the languages of ``known``, a table of texts with their language codes."""
    codes = [r[0] for r in known.select(lang_col).where(F.col(lang_col).isNotNull()).distinct().orderBy(lang_col).collect()]
    train = with_characters(known, text_col).withColumn(
        "_label", F.array_position(F.lit(codes), F.col(lang_col)).cast("double") - 1).where("_label >= 0")
    pieces = [NGram(n=n, inputCol="_chars", outputCol=f"_chars{n}") for n in LENGTHS]
    columns = ", ".join(p.getOutputCol() for p in pieces)
    fitted = Pipeline(stages=[
        *pieces, SQLTransformer(statement=f"SELECT *, concat({columns}) AS _pieces FROM __THIS__"),
        HashingTF(inputCol="_pieces", outputCol="_counts", numFeatures=n_features),
        NaiveBayes(featuresCol="_counts", labelCol="_label", smoothing=smoothing, probabilityCol="_probability",
                   rawPredictionCol="_raw", predictionCol="_prediction"),
    ]).fit(train)
    return PipelineModel([*fitted.stages, IndexToString(inputCol="_prediction", outputCol="predicted_lang", labels=codes)])


def detect_language(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``predicted_lang`` and ``confidence``, the probability of that language by the model."""
    found = model.transform(with_characters(df, text_col))
    return found.select(*df.columns, "predicted_lang", F.array_max(vector_to_array("_probability")).alias("confidence"))
