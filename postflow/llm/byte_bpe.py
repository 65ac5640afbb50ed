"""Byte-level BPE: encoding and decoding with a table of token ranks.

Each task cuts its texts by the split pattern and encodes every distinct piece once: a
piece starts as its bytes, and the neighbours that form the token of lowest rank are
joined, the leftmost first, until no two neighbours form a token. Pairs wait in a heap, so a
very long piece takes hardly more time a byte than a short one.

Ids are those of the public ``tiktoken`` library without special tokens. Null
texts count as empty and have no ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.common import replacing
from postflow.session import ship_library

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a worker process holds at most before it forgets the rarer half; some 150 bytes each.
KEPT_PIECES = 250_000
#: Texts are encoded so many at a time, and fewer if they are long.
SLICE_TEXTS, SLICE_CHARS, SLICE_IDS = 500, 2_000_000, 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def unknown_characters() -> str:
    """Letters and numbers that ``regex`` knows but ``tiktoken`` doesn't, since it follows an older Unicode version."""
    import regex
    import tiktoken

    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    # An encoding leaves out what its pattern doesn't match.
    matched = tiktoken.Encoding("classes", pat_str=r"[\p{L}\p{N}]", special_tokens={},
                                mergeable_ranks={bytes([b]): b for b in range(256)})
    return "".join(sorted(set(known) - set(bytes(matched.encode_ordinary("".join(known))).decode())))


def joined(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece that is encoded separately."""
    ends = list(range(1, len(piece) + 1))  # of the token that starts at each place; 0 where none does
    before = list(range(-1, len(piece)))  # the start of the token that ends at each place
    waiting = [(rank, at, at + 2) for at in range(len(piece) - 1) if (rank := ranks.get(piece[at:at + 2])) is not None]
    heapify(waiting)
    while waiting:
        _, start, end = heappop(waiting)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue  # one of the two has been joined to another token since
        ends[start], ends[middle], before[end] = end, 0, start
        first = before[start]
        if first >= 0 and (rank := ranks.get(piece[first:end])) is not None:
            heappush(waiting, (rank, first, end))
        if end < len(piece) and (rank := ranks.get(piece[start:ends[end]])) is not None:
            heappush(waiting, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class Codec:
    """Encodes and decodes texts within one worker process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        import regex

        self.find = regex.compile(pattern).findall
        # The library takes characters that it doesn't know for symbols; so does the pattern once they are replaced by one.
        self.as_symbols = dict.fromkeys(map(ord, unknown_characters()), "\uFFFD")
        self.unknown = frozenset(unknown_characters())
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends, self.uses = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def forget(self, kept: int) -> None:
        """Forget all encoded pieces but the ``kept`` most used ones; older uses count less each time."""
        often = np.sort(np.argsort(-self.uses, kind="stable")[:kept])
        pieces = list(self.numbers)  # in the order of their numbers
        self.numbers = defaultdict(count(len(often)).__next__, {pieces[at]: i for i, at in enumerate(often.tolist())})
        self.ids, self.ends = self._ids_of(often), np.append(0, np.cumsum(np.diff(self.ends)[often]))
        self.uses = self.uses[often] // 2

    def cut(self, text: str) -> list[str]:
        """The pieces of a text that are encoded separately."""
        if text.isascii() or self.unknown.isdisjoint(text):
            return self.find(text)
        ends = list(accumulate(map(len, self.find(text.translate(self.as_symbols)))))
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self) -> None:
        """Encode the pieces seen since the last call."""
        ids, ranks = [], self.ranks
        for piece in map(str.encode, islice(self.numbers, len(self.ends) - 1, None)):
            whole = ranks.get(piece)
            ids.append(joined(piece, ranks) if whole is None else (whole,))
        if ids:
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*map(len, ids)])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])

    def _ids_of(self, pieces: np.ndarray) -> np.ndarray:
        """The ids of a sequence of pieces, given by their numbers."""
        first, sizes = self.ends[pieces], self.ends[pieces + 1] - self.ends[pieces]
        shift = np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        return self.ids[shift + np.arange(len(shift))]

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of every text, in order."""
        at = 0
        while at < len(texts):
            if len(self.numbers) > KEPT_PIECES:
                self.forget(KEPT_PIECES // 2)
            cut, chars = [], 0
            while at < len(texts) and chars < SLICE_CHARS:
                text = texts[at] or ""
                pieces = self.cut(text)
                cut.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int32, len(pieces)))
                chars, at = chars + len(text), at + 1
            self._learn()
            uses = np.bincount(np.concatenate(cut), minlength=len(self.numbers))
            uses[:len(self.uses)] += self.uses
            self.uses = uses
            yield from map(self._ids_of, cut)

    def decode(self, ids: Sequence[np.ndarray]) -> list[bytes]:
        """The bytes of every sequence of ids."""
        return [b"".join(map(self.tokens.__getitem__, i.tolist())) for i in map(np.asarray, ids)]


class RankTable:
    """A rank file as the driver read it, handed to every worker; one codec serves a worker process."""

    _codecs: dict[str, Codec] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        ranks = read_ranks(path)
        self.name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
        self.ranks = spark.sparkContext.broadcast(ranks)

    def codec(self) -> Codec:
        if self.name not in self._codecs:
            self._codecs.clear()
            self._codecs[self.name] = Codec(self.ranks.value)
        return self._codecs[self.name]


def with_token_ids(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each text's ids as an array of integers; a column of that name is replaced."""
    spark = df.sparkSession
    ship_library(spark)
    table = RankTable(spark, ranks_path)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Only a slice of the batch is held as Python strings and ids at a time.
            for at in range(0, len(batch), SLICE_TEXTS):
                found = list(table.codec().encode(batch.slice(at, SLICE_TEXTS).to_pylist()))
                ends = np.append(0, np.cumsum([*map(len, found)])).astype(np.int32)
                yield pa.ListArray.from_arrays(ends, np.concatenate(found))

    return df.select(*replacing(df, ids), encoded(F.col(f"`{text}`")).alias(ids))


def with_decoded(df: DataFrame, ranks_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of ids; null stays null, and ids that aren't in the table are an error."""
    spark = df.sparkSession
    ship_library(spark)
    table = RankTable(spark, ranks_path)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            texts = table.codec().decode([[] if r is None else r for r in rows])
            yield pd.Series([None if r is None else t.decode("utf-8", "replace")
                             for r, t in zip(rows, texts, strict=True)], dtype=object)

    return df.select(*replacing(df, text), decoded(F.col(f"`{ids}`")).alias(text))


def with_round_trip(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` to prove an encoding without storing it.

    The first hash is of the decimal ids joined by spaces, the second of the bytes
    decoded from them. Columns of these names are replaced.
    """
    spark = df.sparkSession
    ship_library(spark)
    table = RankTable(spark, ranks_path)
    kinds = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}

    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in kinds.items()))
    def proof(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            codec, rows, held, waiting = table.codec(), [], [], 0
            digits = [str(i) for i in range(max(codec.ranks.values()) + 1)]

            def decode() -> None:
                rows.extend((len(ids), hashlib.sha256(" ".join(map(digits.__getitem__, ids.tolist())).encode()).hexdigest(),
                             hashlib.sha256(content).hexdigest())
                            for ids, content in zip(held, codec.decode(held), strict=True))
                held.clear()

            for ids in codec.encode(texts.tolist()):
                held.append(ids)
                waiting += len(ids)
                if waiting > SLICE_IDS:
                    decode()
                    waiting = 0
            decode()
            yield pd.DataFrame(rows, columns=list(kinds))

    return df.select(*replacing(df, *kinds), proof(F.col(f"`{text}`")).alias("_proof")).select(
        *replacing(df, *kinds), "_proof.*")
