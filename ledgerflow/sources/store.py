"""Versioned Parquet tables on a shared file system.

Parquet cannot be updated in place and a path cannot be overwritten while it
is read, so each write of a table lands in a new data folder and becomes
visible only when a small commit file naming it is created.  Readers take the
newest commit, so they only ever see complete versions; a failed write leaves
an unreferenced folder and the previous version readable.  Append commits
name the earlier folders plus the new one; a table kept in buckets names a
folder per bucket, so a load writes only the buckets it touches.

Commit files are created through the Hadoop file system API, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.timekeys import instant


# Local disk has no rename that spares an existing file; within one process this lock stands in for it.
_COMMITTING = threading.Lock()

# Tables take about a fifth less space than with Spark's default, snappy.
COMPRESSION = "zstd"


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self.jvm = sc._jvm
        self.conf = sc._jsc.hadoopConfiguration()
        self.root = self.jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.root.getFileSystem(self.conf)

    def path(self, *parts: str):
        p = self.root
        for part in parts:
            p = self.jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def list_names(self, *parts: str) -> list[str]:
        p = self.path(*parts)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def read_text(self, *parts: str) -> str:
        stream = self.fs.open(self.path(*parts))
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def create_exclusive(self, text: str, *parts: str) -> bool:
        """Create a file with ``text`` unless it exists; True when this call created it.

        HDFS renames only onto free names, so one of several writers wins.  On
        local disk that holds for the writers of one process; an object store
        needs a single writer per table.
        """
        final = self.path(*parts)
        tmp = self.path(*parts[:-1], f".tmp-{uuid.uuid4().hex}")
        out = self.fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        with _COMMITTING:
            ok = not self.fs.exists(final) and self.fs.rename(tmp, final)
        if not ok:
            self.fs.delete(tmp, False)
        return bool(ok)


class VersionedTable:
    """One table: ``<root>/data/<id>/`` folders and ``<root>/_commits/<n>.json`` commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    # -- commits -------------------------------------------------------------
    def versions(self) -> list[int]:
        out = []
        for name in self._fs.list_names("_commits"):
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def commit_info(self, version: int | None = None) -> dict | None:
        vs = self.versions()
        if not vs:
            return None
        v = vs[-1] if version is None else version
        return json.loads(self._fs.read_text("_commits", f"{v:09d}.json"))

    def exists(self) -> bool:
        return bool(self.versions())

    def last_batch(self, stream: str) -> int | str | None:
        """The last batch of ``stream`` that was committed; every commit carries those of all streams."""
        return (self.commit_info() or {}).get("streams", {}).get(stream)

    # -- read / write ----------------------------------------------------------
    def read(self, version: int | None = None) -> DataFrame | None:
        info = self.commit_info(version)
        if info is None:
            return None
        schema = T.StructType.fromJson(json.loads(info["schema"]))
        return self._read(schema, info["parts"], info)

    def read_buckets(self, buckets: list[int]) -> DataFrame | None:
        """The rows of some buckets; all rows of a table that is not kept in buckets."""
        info = self.commit_info()
        if info is None or "buckets" not in info:
            return self.read()
        schema = T.StructType.fromJson(json.loads(info["schema"]))
        return self._read(schema, [info["buckets"][str(b)] for b in buckets if str(b) in info["buckets"]], info)

    def _read(self, schema: T.StructType, parts: list[str], info: dict) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/data/{part}" for part in parts]
        if not info.get("partition_by"):
            return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())
        frames = [self.spark.read.schema(schema).parquet(p) for p in paths]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        return df.select(*schema.fieldNames())

    def write(self, df: DataFrame, mode: str = "overwrite", partition_by: list[str] | None = None,
              batch: tuple[str, int | str] | None = None, buckets: tuple[str, list[int]] | None = None,
              gather: bool = True) -> int:
        """Write ``df`` as the next version and return its number.

        An append must have the table's columns and types.  If another writer
        commits meanwhile, an append goes on top of that version and an
        overwrite fails.  ``batch`` (stream, number) is recorded for
        ``last_batch``.  With ``buckets`` (column of whole numbers, which is
        not stored, and those replaced) the other buckets keep their files.

        Rows of a partition value or bucket are gathered in few tasks first.
        Without ``gather`` each task writes a file per value it holds, which
        saves a shuffle of the table where tasks are large or hold few values.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown mode {mode!r}")
        prev = self.commit_info()
        if mode == "append" and prev is not None:
            stored = T.StructType.fromJson(json.loads(prev["schema"]))
            if {f.name: f.dataType for f in stored} != {f.name: f.dataType for f in df.schema}:
                raise ValueError(f"cannot append {df.schema.simpleString()} to {stored.simpleString()}")
        part = uuid.uuid4().hex
        schema, by = df.schema, partition_by
        if buckets:
            partition_by, schema = [buckets[0]], df.drop(buckets[0]).schema
        if partition_by and gather:
            # gather each partition value's rows into few tasks (adaptive execution
            # splits large values into advisory-sized pieces), so the file count
            # follows the data size rather than tasks x partition values
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("error").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/data/{part}")
        partition_by, more = by, {}
        if buckets:
            kept = {b: p for b, p in (prev or {}).get("buckets", {}).items() if int(b) not in set(buckets[1])}
            folders = [n for n in self._fs.list_names("data", part) if n.startswith(f"{buckets[0]}=")]
            more = {"buckets": kept | {n.split("=")[1]: f"{part}/{n}" for n in folders}}
        while True:
            parts = list(more["buckets"].values()) if buckets else [part]
            if mode == "append" and prev is not None:
                parts = prev["parts"] + parts
                schema = T.StructType.fromJson(json.loads(prev["schema"]))
            version = prev["version"] + 1 if prev else 1
            partitioned = bool(partition_by) or bool(prev and mode == "append" and prev.get("partition_by"))
            info = {"version": version, "parts": parts, "schema": schema.json(), "mode": mode,
                    "streams": (prev or {}).get("streams", {}) | (dict([batch]) if batch else {}),
                    "partition_by": list(partition_by or (prev or {}).get("partition_by") or []) if partitioned else [], **more}
            if self._fs.create_exclusive(json.dumps(info), "_commits", f"{version:09d}.json"):
                return version
            if mode == "overwrite":
                raise RuntimeError(f"concurrent commit to {self.root} version {version}")
            prev = self.commit_info()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The name of the stream that keeps its progress in ``checkpoint``; a new folder gets a new one."""
    fs = _FS(spark, checkpoint)
    if "stream-id" not in fs.list_names("ledgerflow"):
        fs.create_exclusive(uuid.uuid4().hex, "ledgerflow", "stream-id")
    return fs.read_text("ledgerflow", "stream-id")


class TableStore:
    """A folder of versioned tables.

    A store opened for a ``run`` records the run with every table written.
    Opened again for the same run, after a failure, it leaves tables alone
    that the run has written already.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def __getitem__(self, name: str) -> DataFrame:
        df = self.read(name)
        if df is None:
            raise KeyError(name)
        return df

    def read(self, name: str) -> DataFrame | None:
        return self.table(name).read()

    def written(self, name: str) -> bool:
        """Whether this store's run has written the table."""
        return self.run is not None and self.table(name).last_batch("run") == self.run

    def write(self, name: str, df: DataFrame, mode: str = "overwrite",
              partition_by: list[str] | None = None, buckets: tuple[str, list[int]] | None = None,
              gather: bool = True) -> DataFrame:
        t = self.table(name)
        if not self.written(name):
            t.write(df, mode=mode, partition_by=partition_by, buckets=buckets, gather=gather,
                    batch=("run", self.run) if self.run else None)
        return t.read()


BOOKMARK_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType(), False),
    T.StructField("replication_method", T.StringType(), True),
    T.StructField("replication_key_value", T.TimestampNTZType(), True),
])


class Bookmarks:
    """Per-stream high-water marks of incremental loads, kept as a versioned table."""

    def __init__(self, store: TableStore, name: str = "_bookmarks"):
        self.table = store.table(name)
        self.spark = store.spark

    def frame(self) -> DataFrame:
        df = self.table.read()
        return df if df is not None else self.spark.createDataFrame([], BOOKMARK_SCHEMA)

    def get(self, stream: str):
        row = self.frame().where(F.col("stream") == stream).select("replication_key_value").first()
        return None if row is None else row[0]

    def set_many(self, values: dict, method: str = "INCREMENTAL") -> None:
        rows = [(k, method, dt.datetime.fromisoformat(v) if isinstance(v, str) else v) for k, v in values.items()]
        new = self.spark.createDataFrame(rows, BOOKMARK_SCHEMA)
        kept = self.frame().join(new.select("stream"), "stream", "left_anti")
        self.table.write(kept.unionByName(new).coalesce(1))

    def set(self, stream: str, value, method: str = "INCREMENTAL") -> None:
        self.set_many({stream: value}, method)

    def replay_from(self, cursor, streams: list[str] | None = None) -> None:
        """Move incremental bookmarks (all, or the named streams) to ``cursor`` for a backfill.

        Only streams recorded as INCREMENTAL move; full-table streams and an
        empty state are left as they are.
        """
        cur = self.frame()
        sel = F.col("replication_method") == "INCREMENTAL"
        if streams is not None:
            sel = sel & F.col("stream").isin(list(streams))
        if cur.where(sel).limit(1).count() == 0:
            return
        moved = cur.withColumn("replication_key_value",
                               F.when(sel, instant(cursor))
                               .otherwise(F.col("replication_key_value")))
        self.table.write(moved.coalesce(1))
