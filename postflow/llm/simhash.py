"""Near-duplicates by SimHash fingerprints, compared through a table of pivot distances.

Two fingerprints of 64 bits are linked if at most ``max_bits`` bits differ. Cut
into ``max_bits + 3`` blocks, such a pair agrees in at least three whole
blocks, so rows that share some three blocks are brought together and no link is
lost. For every fingerprint the Hamming distances to fixed reference fingerprints
(pivots) are computed beforehand. By the triangle inequality a pair whose
distances to any pivot differ by more than ``max_bits`` can't be a link and is
discarded; the rest is verified bit by bit.

Rows that share blocks are first compared with the one among them that most documents have,
so a large family of near copies costs one comparison a row. Only where rows of different
components are left in a group are these compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import few, replacing, stored
from postflow.llm.components import connected
from postflow.session import ship_library

SHINGLE_WORDS, MAX_BITS = 3, 3
HASH_SEED = 42
SHARED_BLOCKS = 3
N_PIVOTS = 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text.

    A bit is set if it is set in over half of the XXH64 hashes of the word
    shingles, repeats included. ASCII letters are compared in lower case.
    A text shorter than a shingle is one shingle; without words it gives 0.
    """
    import xxhash

    # bytes.lower() and bytes.split() touch exactly the ASCII letters and white space meant here.
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(parts) - words + 1)
    bounds = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in bounds), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the column ``bits``, the fingerprint as a signed bigint."""
    ship_library(df.sparkSession)

    @F.pandas_udf("bigint")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return df.select(*replacing(df, "bits"), bits(F.col(f"`{text}`")).alias("bits"))


def _pivots() -> list[int]:
    """Reference fingerprints: fixed pseudo-random numbers of 64 bits."""
    import xxhash

    return [int(np.uint64(xxhash.xxh64_intdigest(b"pivot", i)).view(np.int64)) for i in range(N_PIVOTS)]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _pivot_table(bits: Column) -> list[Column]:
    """Distances to all pivots, eight to a bigint with a byte each."""
    pivots, packed = _pivots(), []
    for at in range(0, N_PIVOTS, 8):
        column = F.lit(0).cast("bigint")
        for i, pivot in enumerate(pivots[at:at + 8]):
            column = column.bitwiseOR(F.shiftleft(_distance(bits, F.lit(pivot)).cast("bigint"), 8 * i))
        packed.append(column.alias(f"pivots{at // 8}"))
    return packed


def _within(a: str, b: str, max_bits: int) -> Column:
    """No pivot distance of rows ``a`` and ``b`` differs by more than ``max_bits``."""
    test = F.lit(True)
    for i in range(N_PIVOTS):
        one, other = (F.shiftrightunsigned(F.col(f"{r}.pivots{i // 8}"), 8 * (i % 8)).bitwiseAND(F.lit(255))
                      for r in (a, b))
        test = test & (F.abs(one - other) <= max_bits)
    return test


def _block_masks(max_bits: int) -> list[int]:
    """Signed masks of every choice of ``SHARED_BLOCKS`` among the blocks."""
    edges = np.linspace(0, 64, max_bits + SHARED_BLOCKS + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(sum(c)).view(np.int64)) for c in combinations(blocks, SHARED_BLOCKS)]


def _close(a: str, b: str, max_bits: int) -> Column:
    """Rows ``a`` and ``b`` pass the pivot table and differ in at most ``max_bits`` bits."""
    return _within(a, b, max_bits) & (_distance(F.col(f"{a}.bits"), F.col(f"{b}.bits")) <= max_bits)


def linked(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node, root`` of all fingerprints that links join to a smaller one, directly or through others.

    ``fingerprints`` holds ``bits``, each once, and ``n``, the number of documents that have it.
    """
    table = fingerprints.select(F.struct((-F.col("n")).alias("order"), "bits", *_pivot_table(F.col("bits"))).alias("one"))
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("one.bits").bitwiseAND(F.lit(m)).alias("value"))
                     for i, m in enumerate(_block_masks(max_bits))])
    keyed = table.select("one", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(keyed.join(few(stored(shared)), "key"))
    centres = members.groupBy("key").agg(F.min("one").alias("centre"))
    met = stored(members.join(few(stored(centres), 6), "key"))
    near = met.where((F.col("one.bits") != F.col("centre.bits")) & _close("one", "centre", max_bits))
    links = stored(near.select(F.col("one.bits").alias("a"), F.col("centre.bits").alias("b")).distinct())

    roots = connected(links)
    members = met.select("key", "one", F.col("one.bits").alias("node"), F.col("centre.bits").alias("centre")).join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = members.groupBy("key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"),
        F.max(F.when(F.col("node") == F.col("centre"), F.col("root"))).alias("top")).where("low != high")
    rest = stored(members.join(few(stored(mixed.select("key", "top")), 3), "key").select("key", "one", "root", "top"))
    # Rows of the centre's component, mostly the largest, have no need to look for each other.
    x = rest.where("root != top").select("key", "top", F.col("one").alias("x"), F.col("root").alias("x_root"))
    y = rest.select("key", F.col("one").alias("y"), F.col("root").alias("y_root"))
    apart = (F.col("x_root") != F.col("y_root")) & ((F.col("y_root") == F.col("top")) | (F.col("x.bits") < F.col("y.bits")))
    more = x.join(y, "key").where(apart & _close("x", "y", max_bits))
    return connected(links.unionByName(more.select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b")).distinct()))


def _grouped(df: DataFrame, key: str, text: str, words: int, max_bits: int) -> DataFrame:
    """``key, row_key, bits, root, component_id`` of every row; ``root`` is a fingerprint and never null."""
    keyed = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), _row_key(key, text))
    rows = stored(with_fingerprint(keyed, "text", words).select("key", "row_key", "bits"))
    first = rows.groupBy("bits").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
    roots = linked(first, max_bits)
    known = first.join(roots, first["bits"] == roots["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    named = known.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(known.join(named, "root").select("bits", "root", "component_id"), "bits")


def _row_key(key: str, text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("\0")), f"`{text}`").alias("row_key")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``key, bits, component_id`` for every row of ``df``.

    Rows are in one component if a chain of links joins them; its id is the
    smallest key in it. Equal fingerprints count once in the search, so copies
    cost nothing there. Texts without words share fingerprint 0. Rows with a
    null key belong to components but never name them; a component of null keys
    alone has id null.
    """
    return _grouped(df, key, text, words, max_bits).select(F.col("key").alias(key), "bits", "component_id")


def without_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every component: one with its smallest key, or with a null key if it has no other."""
    groups = _grouped(df, key, text, words, max_bits)
    first = (groups.where(F.col("key").eqNullSafe(F.col("component_id")))
             .groupBy("root").agg(F.min("row_key").alias("row_key")).select("row_key"))
    rows = df.select(F.struct("*").alias("row"), _row_key(key, text))
    return rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
