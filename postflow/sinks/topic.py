"""Topic messages: encode rows as broker records and publish them.

Rows become ``key, value`` binary pairs (Spark's Kafka sink shape). With the
Kafka connector on the classpath, pass ``fmt="kafka"`` and the broker options
(``kafka.bootstrap.servers``, ``topic``); any other format, such as a Parquet
folder, serves as a stand-in with the same columns. Kafka writes are
at-least-once; consumers de-duplicate by (partition, offset) or by post id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.records import to_json_keep_nulls


def as_records(df: DataFrame, value: Column | None = None, key: Column | None = None) -> DataFrame:
    """``key, value`` binary columns; by default the value is the row as JSON."""
    v = value if value is not None else to_json_keep_nulls(F.struct(*[F.col(c) for c in df.columns]))
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), v.cast("binary").alias("value"))


def publish(records: DataFrame, fmt: str, options: dict[str, str], path: str | None = None,
            mode: str = "append") -> None:
    """Write encoded records to a topic (batch)."""
    w = records.write.format(fmt).options(**options).mode(mode)
    w.save(path) if path else w.save()
