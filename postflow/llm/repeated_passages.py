"""Removal of passages that a document shares, byte for byte, with an earlier one.

Every string of 50 bytes (a window) that also starts in a document with a smaller id is
removed. Windows that may be equal are brought together first:

1. Each window has an anchor, the least hash among its 20-byte strings. Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so a text falls into passages of some 16 windows with one anchor.
2. Only passages whose anchor occurs in several documents go on. Equal ones are folded, with the smallest document id.
3. Different passages with one anchor share some windows, but not all. They are dealt into groups by their anchor. In
   a group, shards of passages get their Burrows-Wheeler transform each, and the transforms are merged: all suffixes
   are interleaved by their first eight bytes, and every further round takes the byte before each suffix and so
   orders the suffixes that are one byte longer. Suffixes that are still together at the end
   share 50 bytes; those that are alone share no more than the bytes so far and leave the merge.
4. Every passage learns, for each of its windows, the first document that has it.

An anchor with more bytes of different passages than one group may hold has its windows grouped one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import discard, replacing, stored
from postflow.session import ship_library

WINDOW, GRAM = 50, 20
#: Texts are searched so many bytes at a time, at some 60 bytes of memory each.
SLICE_BYTES = 1 << 21
SHARD_BYTES, GROUP_BYTES = 1 << 19, 1 << 23
#: Stands for a missing id, which comes after all others.
LAST = (1 << 63) - 1

SPANS = "array<struct<start:int,end:int>>"


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number; the end is filled up with zeros."""
    out = np.zeros(len(data) + 7, np.uint64)
    out[:len(data)] = data
    for width in (1, 2, 4):
        out[:-width] = out[:-width] << np.uint64(8 * width) | out[width:]
    return out[:len(data)]


def passages(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, end of the windows and anchor of every passage of ``data[edges[i]:edges[i + 1]]`` for all i."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = _eight_bytes(data)
    hashed = eight[:len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15)
    for more in (8, GRAM - 8):
        hashed ^= hashed >> np.uint64(29)
        hashed += eight[more:more + len(hashed)]
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    # The place modulo 64 marks which of several strings in a window is meant; the rest is the anchor.
    least = hashed & ~np.uint64(63) | np.arange(len(hashed), dtype=np.uint64) & np.uint64(63)
    width, wanted = 1, WINDOW - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = np.ones(n, bool)  # windows within one text
    for edge in edges[1:-1].tolist():
        whole[max(0, edge - WINDOW + 1):edge] = False
    new = np.ones(n + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    bounds = np.flatnonzero(new)
    starts, ends = bounds[:-1][whole[bounds[:-1]]], bounds[1:][whole[bounds[:-1]]]
    return starts, ends, (least[starts] >> np.uint64(6)).astype(np.int64)


def transform(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard of texts, ordered by at least the first ``WINDOW`` bytes of each suffix.

    Returns the place of every suffix in order, the byte before it (-1 at the start of
    a text) and the row of the suffix that begins with that byte.
    """
    n = len(data)
    rank, width = np.unique(_eight_bytes(data), return_inverse=True)[1], 8
    # Three ranks fit into one number unless the shard is very long; then two are joined at a time.
    joined = 3 if (n + 1) ** 3 < 1 << 63 else 2
    while width < WINDOW:
        key = rank
        for at in range(width, joined * width, width):
            key = key * (n + 1)
            key[:max(0, n - at)] += rank[at:] + 1
        rank, width = np.unique(key, return_inverse=True)[1], joined * width
    order = np.argsort(rank, kind="stable")
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    before = data[order - 1].astype(np.int16)
    before[row[edges[:-1]]] = -1
    return order, before, row[order - 1]


def merge(texts: list[bytes], shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``b"".join(texts)`` whose windows are found twice or more, and the number of each window."""
    lengths = np.array([len(t) for t in texts])
    edges = np.append(0, np.cumsum(lengths))
    data = np.frombuffer(b"".join(texts), np.uint8)
    cuts = np.unique(np.append(np.searchsorted(edges, np.arange(0, len(data), shard_bytes)), len(texts)))
    place, before, longer = [], [], []
    for a, b in zip(cuts[:-1], cuts[1:]):
        base = edges[a]
        order, byte, row = transform(data[base:edges[b]], edges[a:b + 1] - base)
        place.append(order + base)
        before.append(byte)
        longer.append(row + base)
    place, before, longer = map(np.concatenate, (place, before, longer))

    inside = np.ones(len(data), bool)  # places with eight bytes of their text to come
    for edge in edges[1:].tolist():
        inside[max(0, edge - 7):edge] = False
    eight = _eight_bytes(data)[place]
    rows = np.flatnonzero(inside[place])
    rows = rows[np.argsort(eight[rows])]
    new = np.ones(len(rows) + 1, bool)
    new[1:-1] = np.diff(eight[rows]) != 0
    shared = ~(new[:-1] & new[1:])
    rows, block = rows[shared], np.cumsum(new[:-1], dtype=np.int32)[shared]
    for _ in range(8, WINDOW):
        byte = before[rows]
        held = byte >= 0
        rows, block, byte = longer[rows[held]], block[held], byte[held].astype(np.uint8)
        order = np.argsort(byte, kind="stable")
        rows, block, byte = rows[order], block[order], byte[order]
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = (byte[1:] != byte[:-1]) | (block[1:] != block[:-1])
        shared = ~(new[:-1] & new[1:])
        rows, block = rows[shared], np.cumsum(new[:-1], dtype=np.int32)[shared]
    return place[rows], block


def first_documents(texts: list[bytes], firsts: np.ndarray) -> list[list[dict]]:
    """For each passage, its windows in stretches ``start, end, first`` with one first document."""
    lengths = np.array([len(t) for t in texts])
    edges = np.append(0, np.cumsum(lengths))
    first = np.repeat(firsts, lengths)
    place, block = merge(texts)
    if len(place):
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        least = np.minimum.reduceat(first[place], starts)
        first[place] = np.repeat(least, np.diff(np.append(starts, len(place))))
    changes = np.ones(len(first), bool)
    changes[1:] = first[1:] != first[:-1]
    changes[edges[:-1]] = True
    out: list[list[dict]] = [[] for _ in texts]
    at = np.flatnonzero(changes)
    text = np.searchsorted(edges, at, "right") - 1
    until = np.minimum(np.append(at[1:], len(first)), edges[text + 1] - WINDOW + 1)
    for i, a, b, f in zip(text.tolist(), (at - edges[text]).tolist(), (until - edges[text]).tolist(), first[at].tolist()):
        if a < b:
            out[i].append({"start": a, "end": b, "first": f})
    return out


STRETCHES = "array<struct<start:int,end:int,first:bigint>>"


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The passages of a few texts at a time, with the batch they come from.

    Yields ``batch, text of the slice, first text of the slice, starts, ends, anchors, bytes, edges``."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES)))
            whole = b"".join(texts[first:last])
            edges = np.append(0, np.cumsum([len(t) for t in texts[first:last]]))
            starts, stops, anchor = passages(np.frombuffer(whole, np.uint8), edges)
            yield batch, np.searchsorted(edges, starts, "right") - 1, first, starts, stops, anchor, whole, edges
            first = last


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, doc, first, _, _, anchor, _, _ in _passages(batches):
        yield pa.RecordBatch.from_arrays([pa.array(anchor), batch.column("id").take(pa.array(doc + first))],
                                         ["anchor", "id"])


def _shared_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, known = None, None
    for batch, doc, first, starts, ends, anchor, whole, edges in _passages(batches):
        if batch is not held:
            held, known = batch, np.unique(batch.column("anchors").flatten().to_numpy())
        at = np.minimum(np.searchsorted(known, anchor), len(known) - 1)
        shared = known[at] == anchor
        doc, starts, ends, anchor = doc[shared], starts[shared], ends[shared], anchor[shared]
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(doc + first)), pa.array((starts - edges[doc]).astype(np.int32)),
            pa.array(anchor), pa.array([whole[a:b + WINDOW - 1] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
        ], ["id", "start", "anchor", "passage"])


def _merged(group: pa.Table) -> pa.Table:
    texts, firsts = group.column("passage").to_pylist(), group.column("first").to_numpy()
    _, anchor, n = np.unique(group.column("anchor").to_numpy(), return_inverse=True, return_counts=True)
    found = [[{"start": 0, "end": len(t) - WINDOW + 1, "first": f}] for t, f in zip(texts, firsts.tolist())]
    several = np.flatnonzero(n[anchor] > 1).tolist()  # a passage alone with its anchor has nothing to be merged with
    if several:
        for i, stretches in zip(several, first_documents([texts[i] for i in several], firsts[several])):
            found[i] = stretches
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first", pa.int64())]))
    return pa.table({"anchor": group.column("anchor"), "key": group.column("key"), "windows": pa.array(found, kind)})


def _window_by_window(found: DataFrame) -> DataFrame:
    """The first documents of each passage's windows, by grouping all windows on their bytes."""
    windows = found.select("anchor", "key", "first", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("passage") - WINDOW + 1),
        lambda i: F.substring("passage", i, F.lit(WINDOW)))).alias("at", "window"))
    least = windows.groupBy("window").agg(F.min("first").alias("first"))
    return windows.drop("first").join(least, "window").groupBy("anchor", "key").agg(F.collect_list(
        F.struct(F.col("at").alias("start"), (F.col("at") + 1).alias("end"), "first")).alias("windows"))


def shared_spans(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``id, spans`` for all documents of ``docs`` (``id, text`` as bytes) that repeat an earlier one.

    The spans may overlap and come in no order.
    """
    by_anchor = Window.partitionBy("anchor")
    # Stored before the texts are shuffled, so that the shuffle files of all anchors are gone by then.
    anchors = stored(docs.mapInArrow(_anchors, "anchor bigint, id bigint")
               .withColumn("least", F.min("id").over(by_anchor)).withColumn("most", F.max("id").over(by_anchor))
               .where("least < most").groupBy("id").agg(F.collect_set("anchor").alias("anchors")))
    cut = stored(docs.join(anchors, "id").mapInArrow(
        _shared_passages, "id bigint, start int, anchor bigint, passage binary"), "zstd")
    discard(anchors)

    key = F.xxhash64("passage").alias("key")
    found = stored(cut.groupBy("anchor", key, "passage").agg(F.min("id").alias("first"))
                   .withColumn("n_bytes", F.length("passage")), "zstd")
    # From here on, the passages are read from ``found``, where each is held once.
    places = stored(cut.select("id", "start", "anchor", key))
    discard(cut)
    sizes = found.groupBy("anchor").agg(F.sum("n_bytes").alias("size"))
    # Small enough to broadcast, as each of these anchors has ``group_bytes`` of the text to itself.
    large = F.broadcast(stored(sizes.where(F.col("size") > group_bytes).select("anchor")))
    total = found.agg(F.sum("n_bytes")).first()[0] or 0
    merged = (found.join(large, "anchor", "left_anti")
              .groupBy(F.pmod("anchor", F.lit(1 + total // group_bytes)).alias("group"))
              .applyInArrow(_merged, f"anchor bigint, key bigint, windows {STRETCHES}"))
    known = stored(merged.unionByName(_window_by_window(found.join(large, "anchor"))))
    discard(found)

    earlier = F.filter("windows", lambda w: w["first"] < F.col("id"))
    spans = F.transform(earlier, lambda w: F.struct(
        (F.col("start") + w["start"]).alias("start"), (F.col("start") + w["end"] + WINDOW - 1).alias("end")))
    repeated = stored(places.join(known, ["anchor", "key"])
                      .select("id", spans.alias("spans")).where(F.size("spans") > 0)
                      .groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    discard(places, known)
    return repeated


def without(text: bytes, spans: list[dict]) -> tuple[list[dict], bytes]:
    """The spans in order, joined where they touch, and the bytes outside them."""
    joined: list[dict] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if joined and start <= joined[-1]["end"]:
            joined[-1]["end"] = max(end, joined[-1]["end"])
        else:
            joined.append({"start": start, "end": end})
    kept, at = [], 0
    for span in joined:
        kept.append(text[at:span["start"]])
        at = span["end"]
    return joined, b"".join([*kept, text[at:]])


def without_repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Add ``removed`` (byte spans ``start, end``) and ``kept`` (the remaining bytes) to every row.

    A text counts as its UTF-8 bytes, null as the empty text, and matches lie within one text. A removed
    span may cut a character, so ``kept`` is binary. Rows with one id count as the same document, and rows without id
    as one that comes last: they don't take passages from each other. Columns of the two names are replaced.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf(f"removed {SPANS}, kept binary")
    def cut_out(texts: pa.Array, found: pa.Array) -> pa.Array:
        done = [without(t or b"", s or []) for t, s in zip(texts.to_pylist(), found.to_pylist())]
        return pa.array([{"removed": r, "kept": k} for r, k in done], pa.struct([
            ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())]))

    kept = replacing(df, "removed", "kept")
    rows = df.select(F.struct(*kept).alias("row"), F.col(f"`{text}`").cast("binary").alias("text"),
                     F.coalesce(F.col(f"`{doc_id}`").cast("bigint"), F.lit(LAST)).alias("id"))
    spans = shared_spans(rows.select("id", "text"), group_bytes)
    return rows.join(spans, "id", "left").select("row", cut_out("text", "spans").alias("cut")).select("row.*", "cut.*")
