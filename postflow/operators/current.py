"""Keep the latest capture per key: the archive's 'current' rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list, descending: bool = True) -> DataFrame:
    """One row per key: the first by ``order`` (descending by default).

    A ``row_number() = 1`` filter lets Spark insert a partial group limit before
    the shuffle on the key, so repeated captures are reduced map-side.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*[c.desc() if descending else c.asc() for c in cols])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post id, the capture with the greatest ``received_at``.

    Copies that agree on (id, received_at) are identical, so the choice is
    deterministic; merging the result with the same input again is a no-op.
    """
    return latest_per_key(posts, ["id"], ["received_at"])


def merge_latest(existing: DataFrame, incoming: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Upsert ``incoming`` into ``existing``: the latest row per key wins."""
    return latest_per_key(existing.unionByName(incoming), keys, order)


def earliest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the first by ascending ``order``."""
    return latest_per_key(df, keys, order, descending=False)
