"""Runs: places where a text repeats the same few words over and over.

A run is a stretch of consecutive words with smallest period ``q`` that is at least four
periods and six words long and that no neighbouring word continues.

If a run starts at ``s``, the text after ``s`` and the text after ``s + q`` share as many words as the run is
long, less ``q``, and no place between the two shares as many with them. So places of the text are
joined into classes by the number of words they share, most first, as Kruskal's algorithm joins
nodes by edges. Each class keeps its places in order. Whenever two places become neighbours in
their class and lie close enough for the words they share, they mark a run, found once at its first place.

Only stretches whose five-word sequences occur again in the text are sorted, so texts
without repetition cost little more than splitting them into words.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import replacing
from postflow.session import ship_library

LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Fewest words that the places one period apart share in any run.
LEAST_SHARED = min(max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q) for q in range(1, LEAST_WORDS + 1))

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def word_codes(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words, counted from 0."""
    codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


def _repeating(codes: np.ndarray) -> np.ndarray:
    """Which words lie in a sequence of ``LEAST_SHARED`` words that seems to occur again."""
    n = len(codes) - LEAST_SHARED + 1
    keys = np.zeros(n, np.uint64)
    for i in range(LEAST_SHARED):
        keys = (keys ^ codes[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(codes), bool)
    if len(twice):
        at = np.flatnonzero(np.isin(keys, twice))
        for i in range(LEAST_SHARED):
            covered[at + i] = True
    return covered


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many codes each shares with the next one."""
    n, width = len(codes), 1
    ranks = [codes]
    while True:
        key = ranks[-1] * (n + 1)
        key[:n - width] += ranks[-1][width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if new[order[-1]] == n - 1:
            break
        ranks.append(new)
        width *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(ranks))):
        inside = np.maximum(a, b) < n
        equal = inside & (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)])
        a += equal << k
        b += equal << k
    return order, a - order[:-1]


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    if len(codes) < LEAST_WORDS or not (covered := _repeating(codes)).any():
        return []
    # Covered stretches go one after the other, each closed by a number of its own.
    places = np.flatnonzero(covered)
    breaks = np.append(np.flatnonzero(np.diff(places) > 1) + 1, len(places))
    _, dense = np.unique(codes[places], return_inverse=True)
    joined = np.insert(dense, breaks, dense.max() + 1 + np.arange(len(breaks)))
    places = np.insert(places, breaks, -1)
    order, shared = _sorted_suffixes(joined)

    edges = np.flatnonzero(shared >= LEAST_SHARED)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    position, depth = places[order].tolist(), shared[edges].tolist()
    root: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    found = []

    def top(x: int) -> int:
        path = []
        while (y := root.get(x, x)) != x:
            path.append(x)
            x = y
        for p in path:
            root[p] = x
        return x

    def mark(first: int, second: int, words: int) -> None:
        period = second - first
        if ((LEAST_PERIODS - 1) * period <= words and period + words >= LEAST_WORDS
                and (first == 0 or codes[first - 1] != codes[second - 1])):
            found.append((first, period + words, period))

    for edge, words in zip(edges.tolist(), depth):
        a, b = top(edge), top(edge + 1)
        few, many = members.pop(a, None) or [position[a]], members.pop(b, None) or [position[b]]
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        for i, place in enumerate(few):
            k = bisect_left(many, place)
            if k and (i == 0 or few[i - 1] < many[k - 1]):
                mark(many[k - 1], place, words)
            if k < len(many) and (i + 1 == len(few) or many[k] < few[i + 1]):
                mark(place, many[k], words)
        if len(few) * 8 < len(many):
            for place in few:
                insort(many, place)
        else:
            many += few
            many.sort()
        root[a], members[b] = b, many
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words with only the first period of every run left."""
    words = (text or "").encode("utf-8", "surrogatepass").split()  # splits at the six ASCII blanks only
    runs = find_runs(word_codes(words)) if len(words) >= LEAST_WORDS else []
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def with_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (start, length and period in words, by start) and ``collapsed_text``.

    A word of the text is left out if any run contains it after that run's first period; the
    others are joined by single spaces. Null and empty texts have no runs and collapse to the
    empty text. Columns of the two names are replaced, in whatever case. A
    worker holds one text at a time, with some 8 bytes a repeated word for every doubling of the longest repeat.
    """
    ship_library(df.sparkSession)

    @F.pandas_udf(f"runs {RUNS}, collapsed_text string")
    def runs_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            done = [collapse(t) for t in texts]
            yield pd.DataFrame({
                "runs": [[{"start": s, "length": n, "period": q} for s, n, q in runs] for runs, _ in done],
                "collapsed_text": [t for _, t in done]})

    kept = replacing(df, "runs", "collapsed_text")
    return df.select(*kept, runs_of(F.col(f"`{text}`")).alias("_runs")).select(*kept, "_runs.*")
