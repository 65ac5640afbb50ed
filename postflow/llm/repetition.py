"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines.

Rolling hashes of the characters give every word and line a 64-bit hash, and
rolling hashes of those give every word sequence one, all as numpy arrays. A
text's working memory is about 60 bytes a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.common import replacing
from postflow.session import ship_library

#: Most characters of words that may lie in repeated sequences of so many words.
#: These are the limits published for the MassiveText corpus, as are those for lines.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
REPEAT_WINDOW = 3

MEASURES = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "dup_ngram_share": "double", "dup_line_share": "double",
    "dup_line_chars_share": "double", "base_failed": "boolean", "kept": "boolean"}

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse; kept while they fit most texts."""
    if len(_POWERS[0]) >= n:
        return _POWERS[0][:n], _POWERS[1][:n]
    size = max(1 << 16, 1 << (n - 1).bit_length())
    made = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps))
    if size <= 1 << 20:
        _POWERS[:] = made
    return made[0][:n], made[1][:n]


def rolling_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair of bounds."""
    power, inverse = _powers(len(values) + 1)
    mixed = (values.astype(np.uint64) + np.uint64(1)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed * power[:-1], out=sums[1:])
    out = (sums[ends] - sums[starts]) * inverse[starts]
    return out ^ (out >> np.uint64(32))


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which elements occur more than once."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _covered(words: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a sequence of ``n`` words that occurs more than once."""
    at = np.arange(len(words) - n + 1)
    if len(at) < 2 or not (again := _repeated(rolling_hashes(words, at, at + n))).any():
        return np.zeros(len(words), bool)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(at)] += again
    edges[n:n + len(at)] -= again
    return np.cumsum(edges[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text; null counts as the empty text."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    inside = ~((chars == 32) | ((chars >= 9) & (chars <= 13)))
    turns = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = turns[::2], turns[1::2]
    n_words, word_chars = len(starts), int(inside.sum())
    n_symbols = int(np.isin(chars, [ord(c) for c in SYMBOLS]).sum())
    words, lengths = rolling_hashes(chars, starts, ends), ends - starts

    repeat = _covered(words, REPEAT_WINDOW)
    n_repeat, share, broken = int(repeat.sum()), 0.0, False
    for n, limit in NGRAM_LIMITS.items():
        if not repeat.any():  # a longer repeated sequence would hold a shorter one
            break
        repeat = _covered(words, n)
        part = int(lengths[repeat].sum()) / max(1, word_chars)
        share, broken = max(share, part), broken or part > limit

    cuts = np.flatnonzero(chars == 10)
    line_starts, line_ends = np.append(0, cuts + 1), np.append(cuts, len(chars))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    _, first = np.unique(rolling_hashes(chars, line_starts, line_ends), return_index=True)
    later = np.ones(len(line_starts), bool)
    later[first] = False
    n_dup = int(later.sum())
    line_share = n_dup / max(1, len(later))
    line_chars = int((line_ends - line_starts)[later].sum()) / max(1, len(chars))

    failed = n_words < MIN_WORDS or 100 * n_repeat > 50 * n_words
    kept = not (failed or broken or line_share > LINE_LIMIT or line_chars > LINE_CHARS_LIMIT)
    return n_words, word_chars, n_symbols, n_dup, n_repeat, share, line_share, line_chars, failed, kept


def with_repetition(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``MEASURES`` to every row; columns of the same names are replaced.

    ``kept`` says whether the text passes: at least 50 words, at most half of them in
    three-word sequences that occur again, and repeated longer sequences and
    lines within their limits. Null and empty texts have no words and fail.
    """
    ship_library(df.sparkSession)

    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in MEASURES.items()))
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES))

    return df.select(*replacing(df, *MEASURES), measures(F.col(f"`{text}`")).alias("_measures")).select(
        *replacing(df, *MEASURES), "_measures.*")
