"""Sampling: reproducible keyed samples and Poisson oversampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_32 = 4294967296


def keyed_fraction(key: Column, seed: str) -> Column:
    """The first 8 hex digits of md5(seed + ':' + key), as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_sample(df: DataFrame, key: str, seed: str, fraction: float) -> DataFrame:
    """Rows whose key hashes below ``fraction * 2**32``.

    The choice depends only on the key and the seed, never on partitioning or
    run, and a larger fraction keeps a superset.
    """
    return df.where(keyed_fraction(F.col(key), seed) < F.lit(int(fraction * TWO_32)))


def replacement_sample(df: DataFrame, rate: float, seed: int | None = None) -> DataFrame:
    """Each row repeated a Poisson(``rate``) number of times (sampling with replacement)."""
    return df.sample(withReplacement=True, fraction=rate, seed=seed)
