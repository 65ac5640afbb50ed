"""Relational tables through JDBC, written in batches and without duplicates.

Spark's JDBC writer inserts each partition in batches (``batchsize``) over at
most ``numPartitions`` connections. To make a rerun harmless, rows whose key
is already in the table are left out first (an anti join against the keys
read back through JDBC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=props or {})


def table_exists(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None) -> bool:
    try:
        read_table(spark, url, table, props).schema
        return True
    except Exception:
        return False


def append_new(spark: SparkSession, df: DataFrame, url: str, table: str, keys: list[str],
               props: dict[str, str] | None = None, batchsize: int = 10000,
               num_partitions: int = 8) -> None:
    """Append rows whose key is not yet in ``table`` (creating it when absent)."""
    opts = dict(props or {})
    if table_exists(spark, url, table, opts):
        existing = read_table(spark, url, table, opts).select(*keys)
        df = df.join(existing, keys, "left_anti")
    (df.write.mode("append").option("batchsize", batchsize)
       .option("numPartitions", num_partitions).jdbc(url, table, properties=opts))
