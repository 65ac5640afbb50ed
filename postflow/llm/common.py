"""What several corpus steps share: word counts, stored intermediate tables, output columns."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import fresh_dir

#: A word is a run of characters other than the space and the five ASCII line and tab characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Spark's setting that removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Numbers that a broadcast table holds at most (some 60 MB in memory); larger ones are joined by a shuffle.
BROADCAST_NUMBERS = 4_000_000

#: The folder of every table that :func:`stored` has written and :func:`discard` may remove.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and the work
    before them is done once. The shuffle files of that work are deleted at once, not
    when the driver happens to collect garbage.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "llm")
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of ``tables`` that :func:`stored` returned and no later step reads."""
    for table in tables:
        spark, path = table.sparkSession, _FOLDERS.pop(table)
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def few(df: DataFrame, numbers: int = 2) -> DataFrame:
    """``df``, a stored table of so many ``numbers`` a row, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() * numbers <= BROADCAST_NUMBERS else df


def replacing(df: DataFrame, *new: str) -> list[str]:
    """The columns of ``df`` that stay when columns named ``new`` are added."""
    taken = {n.lower() for n in new}
    return [f"`{c}`" for c in df.columns if c.lower() not in taken]
