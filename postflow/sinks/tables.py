"""File-backed tables: batch-idempotent appends and keyed upserts.

Both keep every write replayable. A streaming batch that is retried writes
the same ``batch_id=N`` folder again (overwrite), so it never duplicates
rows. A keyed table is kept in parts, and each change replaces only the
parts it touches, so a failed upsert leaves the previous version readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.operators.current import latest_per_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing a previous attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All batches written by :func:`write_batch`, without the batch column."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    df = spark.read.format(fmt).load(path)
    return df.drop("batch_id")


#: Number of a row's part, as a column of its own while parts are written.
PART = "_part"


class KeyedTable:
    """A table with one row per key, kept in parts by a hash of the key.

    Of several rows with one key, the first by ``order`` stays; a stored row wins a tie. A merge reads
    only the parts that its keys fall into and rewrites only those in which a row changes, so merging the same rows
    again changes nothing. Every change writes new folders and then a version file that names the folder of
    each part. A failed change leaves the last version as it was. One job at a time may change a table.

    ``parts`` counts when the table is created. A part is sorted by one task, so give large tables more of them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str],
                 descending: bool = True, parts: int = 8):
        self.spark, self.path, self.keys, self.order, self.descending = spark, path.rstrip("/"), keys, order, descending
        self._empty = {"version": 0, "parts": parts, "schema": None, "folders": {}, "sources": {},
                       "batch": -1}

    def _state(self) -> dict:
        fs, place = _fs(self.spark, f"{self.path}/versions")
        if not fs.exists(place):
            return self._empty
        last = max((f.getPath() for f in fs.listStatus(place) if f.getPath().getName().endswith(".json")),
                   key=lambda p: p.getName(), default=None)
        if last is None:
            return self._empty
        stream = fs.open(last)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, state: dict) -> None:
        state = state | {"version": state["version"] + 1}
        name = f"{self.path}/versions/{state['version']:012d}"
        fs, draft = _fs(self.spark, f"{name}.draft")
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if not fs.rename(draft, _fs(self.spark, f"{name}.json")[1]):
            raise FileExistsError(f"{name}.json")

    def _part_of(self, state: dict) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(state["parts"])).cast("int")

    def _rows(self, state: dict, parts: list[int] | None = None) -> DataFrame:
        folders = [f for p, f in state["folders"].items() if parts is None or int(p) in parts]
        schema = StructType.fromJson(state["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def _put(self, state: dict, rows: DataFrame, parts: list[int], sources: dict | None = None) -> None:
        """Make ``rows``, numbered by part, all that the given parts hold."""
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.partitionBy(PART).parquet(f"{self.path}/{folder}")
        fs, place = _fs(self.spark, f"{self.path}/{folder}")
        filled = {f.getPath().getName().removeprefix(f"{PART}=") for f in fs.listStatus(place) if f.isDirectory()}
        folders = {p: f for p, f in state["folders"].items() if int(p) not in parts}
        self._commit(state | {"schema": rows.drop(PART).schema.jsonValue(), "sources": sources or state["sources"],
                              "folders": folders | {p: f"{folder}/{PART}={p}" for p in filled}})

    def _best(self, stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
        """The winning rows; ``_stored`` tells those that are stored already."""
        rows = incoming.withColumn("_stored", F.lit(False))
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("_stored", F.lit(True)))
        first = F.col("_stored") if self.descending else ~F.col("_stored")
        return latest_per_key(rows.repartition(PART), [PART, *self.keys], [*self.order, first], self.descending)

    def read(self, parts: list[int] | None = None) -> DataFrame | None:
        """The table, or some of its parts; None before the first change."""
        state = self._state()
        return self._rows(state, parts) if state["schema"] else None

    def last_batch(self) -> int:
        """The last batch of a stream that was merged under its number; -1 before the first."""
        return self._state()["batch"]

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows of the parts that hold ``keys``, to join a few keys with a large table; they must be there."""
        state = self._state()
        return self._rows(state, [r[0] for r in keys.select(self._part_of(state)).distinct().collect()])

    def changes(self, incoming: DataFrame) -> DataFrame:
        """What merging ``incoming`` would change: rows that enter with ``change`` 1, rows that leave with -1."""
        state = self._state()
        part = self._part_of(state)
        incoming = incoming.withColumn(PART, part)
        if not state["schema"]:
            return self._best(None, incoming).drop("_stored", PART).withColumn("change", F.lit(1))
        stored = self._rows(state, [r[0] for r in incoming.select(PART).distinct().collect()]).withColumn(PART, part)
        both = self._best(stored, incoming).where("NOT _stored").drop("_stored").withColumn("change", F.lit(1))
        keys = both.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        return both.unionByName(stored.join(keys, same, "left_semi").withColumn("change", F.lit(-1))).drop(PART)

    def merge(self, incoming: DataFrame, batch: int | None = None) -> list[int]:
        """Merge rows in and return the parts that changed; ``batch`` numbers the micro-batch of a stream."""
        state = self._state()
        if batch is not None:
            state = state | {"batch": batch}
        part = self._part_of(state)
        incoming = incoming.withColumn(PART, part).persist()
        try:
            parts = [r[0] for r in incoming.select(PART).distinct().collect()]
            stored = None
            if state["schema"]:
                narrow = list(dict.fromkeys([PART, *self.keys, *self.order]))
                stored = self._rows(state, parts).withColumn(PART, part)
                parts = [r[0] for r in self._best(stored.select(narrow), incoming.select(narrow))
                         .where("NOT _stored").select(PART).distinct().collect()]
                stored = self._rows(state, parts).withColumn(PART, part)
            if parts or not state["schema"]:
                self._put(state, self._best(stored, incoming.where(F.col(PART).isin(parts))).drop("_stored"), parts)
            elif batch is not None:
                self._commit(state)
            return parts
        finally:
            incoming.unpersist()

    def remove(self, keys: DataFrame) -> list[int]:
        """Remove every row whose key appears in ``keys`` and return the parts that changed."""
        state = self._state()
        if not state["schema"]:
            return []
        part = self._part_of(state)
        keys = keys.select(*self.keys).distinct()
        parts = [r[0] for r in keys.select(part).distinct().collect()]
        rows = self._rows(state, parts)
        parts = [r[0] for r in rows.select(*self.keys).join(keys, self.keys, "left_semi").select(part).distinct().collect()]
        if parts:
            left = self._rows(state, parts).join(keys, self.keys, "left_anti").select(*rows.columns)
            self._put(state, left.withColumn(PART, part).repartition(PART), parts)
        return parts

    def follow(self, source: KeyedTable, make: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Bring a table derived from ``source`` up to date and return the parts that changed.

        ``make`` gets the rows of the parts of ``source`` that changed since the last call, with
        the number of their part in ``_part``, and returns what this table shall hold for them, numbered likewise.
        """
        theirs, state = source._state(), self._state()
        parts = [p for p in range(theirs["parts"]) if theirs["folders"].get(str(p)) != state["sources"].get(str(p))]
        if parts or not state["schema"]:
            rows = source._rows(theirs, parts).withColumn(PART, source._part_of(theirs))
            self._put(state | {"parts": theirs["parts"]}, make(rows), parts, theirs["folders"])
        return parts

    def upsert(self, incoming: DataFrame) -> DataFrame:
        """Merge rows in; returns the table."""
        self.merge(incoming)
        return self.read()

    def delete(self, keys_df: DataFrame) -> DataFrame:
        """Remove rows by key; returns the table."""
        self.remove(keys_df)
        return self.read()
