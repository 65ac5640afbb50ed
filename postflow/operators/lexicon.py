"""Learning a sentiment lexicon from labelled texts.

A word's polarity is how much more often it occurs in positive than in negative texts, as a
logarithm of the ratio of its smoothed shares. All that is summed are whole numbers, so the result doesn't depend
on the order or partitioning of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import clean_standard, letter_tokens
from postflow.operators.sentiment import context_sql, with_lexicon

#: The log ratio that counts as a polarity of 1: some 20 times as frequent in one class.
FULL_POLARITY = 3.0

MIN_DEVIATIONS = 2.5


def learn_polarities(texts: DataFrame, lexicon: DataFrame, key_cols: list[str], positive: str = "POSITIVE",
                     min_deviations: float = MIN_DEVIATIONS) -> DataFrame:
    """``word, polarity`` from ``texts`` with ``text`` and ``label``; ``key_cols`` identify them.

    ``lexicon`` gives the intensifiers and negators, which are no words of the result. A word behind a negator
    counts for the other label, as scoring will turn it round. Words whose counts lie within
    ``min_deviations`` standard deviations of an even spread may owe them to chance and are left out. Polarities have two decimals, like those of any lexicon.
    """
    modifiers = lexicon.where("kind != 'term'")
    df, entries = with_lexicon(texts, "text", key_cols, modifiers)
    found = df.withColumn("_tok", letter_tokens(clean_standard("text"))).withColumn(
        "_ent", F.transform("_tok", lambda t: F.try_element_at(entries, t)))
    words = found.select(*key_cols, "label", F.explode(F.array_distinct(F.expr(
        f"transform(filter({context_sql('_ent', '_tok')}, c -> c.k IS NULL), c -> named_struct('word', c.t, 'turned', "
        "coalesce(c.p1.kind = 'negator' OR (c.p1.kind = 'intensifier' AND c.p2.kind = 'negator'), false)))"))).alias("w"))
    liked = (F.col("label") == positive) != F.col("w.turned")
    counts = words.groupBy("w.word").agg(F.count_if(liked).alias("p"), F.count_if(~liked).alias("n"))
    total = counts.agg(F.sum("p").alias("_p"), F.sum("n").alias("_n"))
    ratio = F.log((F.col("p") + 1) / (F.col("_p") + 1)) - F.log((F.col("n") + 1) / (F.col("_n") + 1))
    polarity = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio / FULL_POLARITY)), 2)
    share, n = F.col("_p") / (F.col("_p") + F.col("_n")), F.col("p") + F.col("n")
    far = F.abs(F.col("p") - n * share) > min_deviations * F.sqrt(n * share * (1 - share))
    # The totals are a single row.
    return counts.join(F.broadcast(total)).where(far).select("word", polarity.alias("polarity")).where("polarity != 0")


def as_lexicon(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Learnt words as the terms of a lexicon that keeps the other's intensifiers and negators.

    A learnt word is as subjective as it is polar.
    """
    terms = words.select("word", F.lit("term").alias("kind"), F.col("polarity").cast("decimal(4,2)").alias("polarity"),
                         F.abs("polarity").cast("decimal(4,2)").alias("subjectivity"))
    return terms.unionByName(lexicon.where("kind != 'term'"), allowMissingColumns=True)
