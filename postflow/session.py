"""Session helpers: table locations, the shared work folder and time zone."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_BASE: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every job reads and prints instants in UTC.

    JSON objects that repeat a key are read like any other, with the last value.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (``<data_dir>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of newly landed files.

    ``data_dir`` may hold ``<name>.parquet`` as a single file or as a folder of
    part files; the file source picks up every file whose name matches, once,
    and remembers what it has read in the query's checkpoint.
    """
    use_utc(spark)
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only when neither is set -- a local test session -- a fresh
    folder of our own is created and registered as the checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        key = id(sc)
        if key not in _FALLBACK_BASE:
            _FALLBACK_BASE[key] = tempfile.mkdtemp(prefix="postflow-")
        base = _FALLBACK_BASE[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused sub-folder of the shared folder for one run of a job."""
    return "/".join([shared_dir(spark), "postflow", *parts, uuid.uuid4().hex])


_SHIPPED: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors (once per context).

    Jobs that run Python on executors (callers' functions, row writers)
    need it there; the package is zipped into the shared folder and added
    with ``addPyFile``, as one would a wheel on a cluster.
    """
    import zipfile
    # Whole texts fill batches of 64 MB otherwise, which an executor holds several times over.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = fresh_dir(spark, "lib")
    if "://" in folder and not folder.startswith("file:"):
        # addPyFile copies a driver file to every executor, so the zip only
        # has to exist on the driver when the shared folder is remote.
        folder = tempfile.mkdtemp(prefix="postflow-lib-")
    folder = folder.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "postflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
