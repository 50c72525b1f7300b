"""A folder of published tables with an all-or-nothing commit log.

Each commit first writes every table it changes to a fresh folder, then adds
one small Parquet file to ``_log``. Readers take the log as the truth: a table
is its last ``replace`` folder plus the ``append`` folders committed after it.
A ``part`` folder is an append with a name: it takes the place of the folder that
had this name, so that a job can rewrite one part of a table and leave the rest.
Data written by a commit that never reached the log is invisible, so a failed
job leaves the previously published tables current. The log holds one row per
table per commit, so it stays small next to the data.

This assumes one writer at a time and an atomic file rename, as on HDFS or a
local or network file system.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.session import at_once

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("job", T.StringType(), False),
        T.StructField("namespace", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("path", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)

REPLACE = "replace"
APPEND = "append"
PART = "part"
MARK = "mark"


@dataclass(frozen=True)
class Write:
    """One table change of a commit; for ``PART`` the note is the name of the part."""

    namespace: str
    table: str
    frame: DataFrame | None
    mode: str = REPLACE
    note: str | None = None
    path: str | None = None


def _without_store(path: str) -> str:
    """A path without the scheme and host of its file system."""
    return re.sub("^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


class TableStore:
    """Published tables under ``root``, grouped in namespaces (raw, base, ...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The log as read once, then extended by this writer's own commits.
        self._rows: list[T.Row] | None = None
        # Columns of the folders written or read so far: Spark need not open their files to find them.
        self._schemas: dict[str, T.StructType] = {}

    # -- log -------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def exists(self, path: str) -> bool:
        """True when ``path`` exists on the store's file system."""
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _read_log(self) -> list[T.Row]:
        if not self.exists(f"{self.root}/_log"):
            return []
        fs, hpath = self._fs(f"{self.root}/_log")
        if len(fs.listStatus(hpath)) == 0:
            return []
        # Reading the folder (not a glob) skips hidden entries still being written.
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log").orderBy("seq").collect()

    def _log_rows(self) -> list[T.Row]:
        # The log is metadata (one row per table per commit), never data. With
        # one writer at a time, the copy read at the start stays complete once
        # this writer's commits are added to it.
        if self._rows is None:
            self._rows = self._read_log()
        return self._rows

    def log(self) -> DataFrame:
        """Every committed change, one row per table per commit."""
        return self.spark.createDataFrame(self._log_rows(), LOG_SCHEMA)

    def next_seq(self) -> int:
        rows = self._log_rows()
        return 1 if not rows else max(r.seq for r in rows) + 1

    # -- reading -----------------------------------------------------------
    def current_paths(self, namespace: str | None = None) -> dict[tuple[str, str], dict[str, str]]:
        """Folders that make up each current table, by part name or else by path."""
        tables: dict[tuple[str, str], dict[str, str]] = {}
        for row in self._log_rows():
            if namespace is not None and row.namespace != namespace:
                continue
            ident = (row.namespace, row.table_name)
            if row.mode == REPLACE:
                tables[ident] = {row.path: row.path}
            elif row.mode in (APPEND, PART):
                tables.setdefault(ident, {})[row.note if row.mode == PART else row.path] = row.path
        return tables

    def has_table(self, namespace: str, table: str) -> bool:
        return (namespace, table) in self.current_paths(namespace)

    def read(self, namespace: str, table: str, schema: T.StructType | None = None, part: str | None = None) -> DataFrame:
        """The current table, or one named part of it; without a folder it is empty if a schema is given."""
        folders = self.current_paths(namespace).get((namespace, table), {})
        paths = [path for name, path in folders.items() if part in (None, name)]
        if not paths:
            if schema is None:
                raise KeyError(f"no published table {namespace}.{table}")
            return self.spark.createDataFrame([], schema)
        return self.load(*paths, schema=schema)

    def load(self, *paths: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of published or staged folders, with the columns of the first one unless a schema is given."""
        schema = schema or self._schemas.get(paths[0])
        if schema is not None:
            return self.spark.read.schema(schema).parquet(*paths)
        rows = self.spark.read.parquet(*paths)
        self._schemas[paths[0]] = rows.schema
        return rows

    def read_since(self, namespace: str, table: str, seq: int, schema: T.StructType, besides: str) -> DataFrame:
        """What the current table took in after commit ``seq``, without the commits whose note is ``besides``."""
        current = self.current_paths(namespace).get((namespace, table), {}).values()
        newer = {r.path for r in self._log_rows() if r.seq > seq and r.note != besides}
        paths = [path for path in current if path in newer]
        if paths:
            return self.load(*paths, schema=schema)
        # Spark sees that this is empty when it plans, and leaves out joins with it.
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        return self.spark.range(1).where(F.lit(False)).select(*nothing)

    def folders_with(self, namespace: str, table: str, keys: DataFrame, key: str) -> tuple[list[str], list[str]]:
        """The folders of the current table that hold a row of ``keys``, and the others."""
        folders = list(self.current_paths(namespace)[namespace, table].values())
        rows = self.load(*folders, schema=T.StructType([keys.schema[key]])).select(key, F.col("_metadata.file_path").alias("__file"))
        # One row per file of the table.
        found = rows.join(keys, key, "left_semi").select("__file").distinct().collect()
        files = {unquote(_without_store(r[0])) for r in found}
        held = {f: {file for file in files if f"{file}/".startswith(f"{_without_store(f)}/")} for f in folders}
        if set().union(*held.values()) != files:
            return folders, []  # A file system that names files otherwise than their folders.
        return [f for f in folders if held[f]], [f for f in folders if not held[f]]

    def marks(self, job: str) -> DataFrame:
        """Progress marks a job recorded with its commits."""
        return self.log().where((F.col("job") == job) & (F.col("mode") == MARK))

    def marked(self, job: str, name: str) -> list[T.Row]:
        """The log rows of the progress marks called ``name``, in commit order."""
        return [r for r in self._log_rows() if (r.job, r.mode, r.table_name) == (job, MARK, name)]

    # -- writing -----------------------------------------------------------
    def stage(self, frame: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``frame`` once to an unpublished folder and return its path.

        Later steps read the staged copy back, so a plan with side effects
        (such as calls to a service) runs exactly once per commit. A staged
        folder, or one of its partition folders, can later be published as a
        table without copying it.
        """
        path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        writer = frame.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if not partition_by:
            self._schemas[path] = frame.schema
        return path

    def partitions(self, path: str) -> dict[str, str]:
        """The partition folders of a staged folder, by their value."""
        fs, hpath = self._fs(path)
        names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
        return {name.split("=", 1)[1]: f"{path}/{name}" for name in names if "=" in name}

    def discard(self, path: str) -> None:
        """Remove a staged folder this store wrote and never published."""
        fs, hpath = self._fs(path)
        fs.delete(hpath, True)

    def adopt(self, job: str, namespace: str, table: str, path: str) -> int:
        """Publish an existing Parquet file or folder as a table, without copying it."""
        return self.commit(job, [Write(namespace, table, None, REPLACE, path=path)])

    def _write_log_entry(self, seq: int, rows: list[tuple]) -> None:
        """Write one commit's log rows as one small file, made visible by a rename.

        The file is first written under a hidden name, which readers skip, and
        then renamed into place, so a reader sees the whole entry or none of it.
        """
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        root = f"{self.root}/_log"
        if "://" in root:
            filesystem, base = pafs.FileSystem.from_uri(root)
        else:
            filesystem, base = pafs.LocalFileSystem(), root.removeprefix("file:")
        filesystem.create_dir(base, recursive=True)
        names = LOG_SCHEMA.fieldNames()
        table = pa.Table.from_pylist(
            [dict(zip(names, r)) for r in rows],
            schema=pa.schema([
                ("seq", pa.int64(), False), ("job", pa.string(), False), ("namespace", pa.string(), False),
                ("table_name", pa.string(), False), ("mode", pa.string(), False), ("path", pa.string()),
                ("note", pa.string()), ("committed_at", pa.timestamp("us"), False),
            ]),
        )
        name = f"{seq:012d}-{uuid.uuid4().hex[:8]}.parquet"
        hidden = f"{base}/.{name}"
        pq.write_table(table, hidden, filesystem=filesystem)
        filesystem.move(hidden, f"{base}/{name}")

    def commit(self, job: str, writes: Iterable[Write]) -> int:
        """Write every table, all at the same time, then publish them with one log file."""
        seq = self.next_seq()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        written: dict[str, DataFrame] = {}
        rows = []
        try:
            for w in writes:
                path = w.path
                if w.mode != MARK and path is None:
                    path = f"{self.root}/{w.namespace}/{w.table}/{seq:012d}-{uuid.uuid4().hex[:8]}"
                    written[path] = w.frame
                rows.append((seq, job, w.namespace, w.table, w.mode, path, w.note, now))
            at_once(self.spark, (partial(frame.write.parquet, path) for path, frame in written.items()))
            self._schemas |= {path: frame.schema for path, frame in written.items()}
            self._write_log_entry(seq, rows)
            self._log_rows().extend(T.Row(**dict(zip(LOG_SCHEMA.fieldNames(), r))) for r in rows)
        except BaseException:
            for path in written:
                fs, hpath = self._fs(path)
                fs.delete(hpath, True)
            raise
        return seq
