"""Stored review tables with all-or-nothing replace and append.

A table lives under ``<root>/<name>``.  Every write puts its Parquet files in
a new folder ``data/segment=<version>`` and only then adds a commit marker
``_commits/<version>.json``, a small JSON file that lists the data folders
making up the table, its number of rows, counted while they were written, and
the versions of the tables it was built from.  Versions count up from the last
one, whatever a writer's clock says.  The marker is written under a hidden name and moved into place, so it appears
whole or not at all; it goes through Spark's own file systems, so a table can
be wherever Spark can write.  Readers take
the newest commit, so they see either the old table or the new one, never a
half-written one, and a job can read a table while it writes its
replacement.  Nothing is ever deleted: a rerun replaces a table by committing
a newer version, and a write that was stopped part-way leaves only an
uncommitted folder that no reader looks at.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Commit:
    version: str
    segments: tuple[str, ...]
    partition_by: tuple[str, ...]
    inputs: dict
    params: str
    segment_keys: tuple[str, ...] = ()
    # None where it is not known, as for tables kept by key.
    rows: int | None = None


SEGMENT = "segment"


def _new_version(last: Commit | None) -> str:
    """The version after ``last``; the random part keeps two writers' folders apart."""
    number = int(last.version.split("-")[0]) + 1 if last else 1
    return f"{number:020d}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


class Files:
    """The file system that Spark uses for a folder, and the few things commits need of it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm, self.folder = spark._jvm, folder
        self.fs = self.path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def names(self, folders: bool = False) -> list[str]:
        if not self.fs.exists(self.path("")):
            return []
        return sorted(f.getPath().getName() for f in self.fs.listStatus(self.path("")) if f.isDirectory() == folders)

    def read(self, name: str) -> str:
        stream = self.fs.open(self.path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a file under a hidden name, then move it into place in one step."""
        hidden = self.path(f".{name}.tmp")
        stream = self.fs.create(hidden, True)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        if not self.fs.rename(hidden, self.path(name)):
            raise OSError(f"{self.folder}/{name} could not be put in place")


def latest_commit(spark: SparkSession, root: str, name: str) -> Commit | None:
    """The newest committed version of a table, or None if it was never committed.

    Commit markers are small JSON files named by version, so the newest is
    the largest name in the folder; reading it is a listing and one small
    read, no Spark job.
    """
    files = Files(spark, f"{table_path(root, name)}/_commits")
    names = [n for n in files.names() if n.endswith(".json") and not n.startswith((".", "_"))]
    if not names:
        return None
    r = json.loads(files.read(names[-1]))
    return Commit(r["version"], tuple(r["segments"]), tuple(r["partition_by"]), dict(r["inputs"]), r["params"],
                  tuple(r.get("segment_keys", ())), r.get("rows"))


def _write_commit(spark: SparkSession, root: str, name: str, commit: Commit) -> None:
    """Publish a commit marker."""
    body = {**asdict(commit), "committed_at": time.time()}
    Files(spark, f"{table_path(root, name)}/_commits").publish(f"{commit.version}.json", json.dumps(body))


def _data_path(root: str, name: str, version: str) -> str:
    return f"{table_path(root, name)}/data/{SEGMENT}={version}"


def write_table(
    df: DataFrame,
    root: str,
    name: str,
    *,
    mode: str = "replace",
    partition_by: tuple[str, ...] | list[str] = (),
    sort_by: tuple[str, ...] | list[str] = (),
    inputs: dict | None = None,
    params: str = "",
) -> Commit:
    """Store ``df`` as table ``name`` under ``root`` and commit it.

    ``mode="replace"`` makes ``df`` the whole table; ``mode="append"`` adds it
    to the table's current rows.  ``partition_by`` lays the files out in one
    folder per value, range-partitioned on the partition and ``sort_by``
    columns so that each task writes few, sorted files; ``sort_by`` alone sorts
    within each file.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    previous = latest_commit(spark, root, name)
    version = _new_version(previous)
    data_path = _data_path(root, name, version)
    partition_by, sort_by = tuple(partition_by), tuple(sort_by)
    if mode == "append" and previous is not None and previous.partition_by != partition_by:
        raise ValueError(f"table {name} is laid out by {previous.partition_by}, not {partition_by}")
    out, written = df, Observation()
    if partition_by:
        out = out.repartitionByRange(*partition_by, *sort_by)
    if partition_by or sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    out = out.observe(written, F.count(F.lit(1)).alias("rows"))
    out.write.mode("errorifexists").partitionBy(*partition_by).parquet(data_path)
    segments, rows = (data_path,), written.get["rows"]
    if mode == "append" and previous is not None:
        segments = previous.segments + segments
        rows = None if previous.rows is None else previous.rows + rows
    commit = Commit(version, segments, partition_by, dict(inputs or {}), params, rows=rows)
    _write_commit(spark, root, name, commit)
    return commit


def write_uncommitted(df: DataFrame, root: str, name: str) -> str:
    """Write ``df``'s files for table ``name`` without committing them, as a writer stopped mid-way leaves them.

    Used to rehearse recovery: readers and reruns must ignore the folder.
    """
    data_path = _data_path(root, name, _new_version(latest_commit(df.sparkSession, root, name)))
    df.write.mode("errorifexists").parquet(data_path)
    return data_path


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    *,
    commit: Commit | None = None,
    keep_partition_columns: bool = False,
) -> DataFrame:
    """Read the newest committed version of a table with its declared schema.

    Partition columns of a laid-out table are read as long and dropped unless
    ``keep_partition_columns`` is set, so filters on them prune folders first.
    """
    commit = commit or latest_commit(spark, root, name)
    if commit is None:
        raise FileNotFoundError(f"table {name} has no committed version under {root}")
    read_schema = T.StructType(
        list(schema.fields) + [T.StructField(p, T.LongType(), True) for p in commit.partition_by
                               if p not in schema.fieldNames()]
    )
    # Segments are folders of one layout below ``data``, so however many there are, they make one scan.
    df = spark.read.schema(read_schema).option("basePath", f"{table_path(root, name)}/data").parquet(*commit.segments)
    extra = [p for p in commit.partition_by if p not in schema.fieldNames()] if keep_partition_columns else []
    return df.select(*schema.fieldNames(), *extra)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return latest_commit(spark, root, name) is not None


def key_filter(column: str, keys) -> Column:
    """Rows whose ``column`` is one of ``keys``; a None key selects the NULL rows."""
    values = [k for k in keys if k is not None]
    cond = F.col(column).isin(values) if values else F.lit(False)
    if any(k is None for k in keys):
        cond = cond | F.col(column).isNull()
    return cond


_PART = "_segment"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def replace_partitions(
    df: DataFrame,
    root: str,
    name: str,
    key: str,
    keys,
    *,
    inputs: dict | None = None,
    params: str = "",
    append: bool = False,
) -> Commit:
    """Replace the rows of table ``name`` whose ``key`` is one of ``keys`` with the rows of ``df``.

    The table is kept as one data folder per key value; a call writes new
    folders only for the given keys and commits a segment list that swaps
    them in, so its cost follows the rows replaced, not the table.  ``df``
    must hold the complete new content of those keys; a key without rows in
    ``df`` leaves the table.  With ``append``, ``df`` holds further rows of those
    keys, and their folders join the ones already there.
    """
    spark = df.sparkSession
    previous = latest_commit(spark, root, name)
    version = _new_version(previous)
    data_path = f"{table_path(root, name)}/data/{version}"
    df.withColumn(_PART, F.col(key)).write.mode("errorifexists").partitionBy(_PART).parquet(data_path)
    replaced = set() if append else {_key_text(k) for k in keys}
    kept = [(k, path) for k, path in zip(previous.segment_keys, previous.segments) if k not in replaced] if previous is not None else []
    for folder in Files(spark, data_path).names(folders=True):
        if folder.startswith(f"{_PART}="):
            value = folder[len(_PART) + 1:]
            kept.append((_NULL_KEY if value == _NULL_PART else unquote(value), f"{data_path}/{folder}"))
    # The newest folder of a key stays its last.
    kept.sort(key=lambda segment: segment[0])
    commit = Commit(version, tuple(path for _, path in kept), (), dict(inputs or {}), params, tuple(k for k, _ in kept))
    _write_commit(spark, root, name, commit)
    return commit


def spread(df: DataFrame, key: str, keys, by: str) -> DataFrame:
    """Bring the rows of each of ``keys`` together in few tasks before they are written by ``key``.

    Every task writes a file for each key it holds.  A key is cut by ``by`` into
    as many pieces as keep all tasks busy, so no task has to take a whole key
    where there are more tasks than keys.
    """
    pieces = -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // max(1, len(keys)))
    return df.repartition(F.col(key), F.pmod(F.xxhash64(by), F.lit(pieces)))


_NULL_KEY = "\\N"


def _key_text(k) -> str:
    return _NULL_KEY if k is None else str(k)


def key_value(text: str) -> int | None:
    """The whole-number key that a commit's segment key stands for."""
    return None if text == _NULL_KEY else int(text)


def read_segments(spark: SparkSession, root: str, name: str, schema: T.StructType, keys=None) -> DataFrame:
    """Read a table kept by :func:`replace_partitions`, optionally only the segments of ``keys``."""
    commit = latest_commit(spark, root, name)
    if commit is None:
        return spark.createDataFrame([], schema)
    paths = list(commit.segments)
    if keys is not None:
        wanted = {_key_text(k) for k in keys}
        paths = [p for k, p in zip(commit.segment_keys, commit.segments) if k in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, root: str, name: str, schema: T.StructType) -> Commit:
    """Rewrite a table's current rows as one new version, so reads no longer union many appended segments.

    The layout (partition columns) is kept; earlier versions stay on disk
    untouched, and readers switch to the compacted version at its commit.
    """
    commit = latest_commit(spark, root, name)
    if commit is None:
        raise FileNotFoundError(f"table {name} has no committed version under {root}")
    current = read_table(spark, root, name, schema, commit=commit, keep_partition_columns=True)
    return write_table(current, root, name, partition_by=commit.partition_by,
                       inputs={**commit.inputs, "compacted_from": commit.version}, params=commit.params)
