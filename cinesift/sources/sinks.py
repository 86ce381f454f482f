"""Table sinks with atomic publication, and a store for fitted models.

A published table lives in ``<root>/<name>/v-<stamp>/`` and a small pointer
file ``<root>/<name>/_CURRENT`` names the live version.  A new version is
written completely (Spark's own ``_SUCCESS`` commit) before the pointer is
swapped with a rename, so readers see either the old or the new table, never
half of one.  Nothing is deleted: earlier versions stay until an operator
removes them.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cinesift.session import is_local_path, join_path, local_path, shuffles_released


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    if is_local_path(spark, path):
        p = local_path(path)
        if not os.path.exists(p):
            return None
        with open(p, encoding="utf-8") as fh:
            return fh.read().strip()
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return (reader.readLine() or "").strip()
    finally:
        stream.close()


def _write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    if is_local_path(spark, path):
        os.makedirs(os.path.dirname(local_path(path)), exist_ok=True)
        with open(local_path(tmp), "w", encoding="utf-8") as fh:
            fh.write(text + "\n")
        os.replace(local_path(tmp), local_path(path))
        return
    fs, htmp = _fs(spark, tmp)
    out = fs.create(htmp, True)
    out.write(bytearray((text + "\n").encode("utf-8")))
    out.close()
    _, hpath = _fs(spark, path)
    if fs.exists(hpath):
        # object stores lack atomic rename-over; the pointer is tiny and the
        # version it names is complete, so a reader retrying sees one of the two
        fs.delete(hpath, False)
    fs.rename(htmp, hpath)


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointer(self, name: str) -> str:
        return join_path(self.root, name, "_CURRENT")

    def version_path(self, name: str) -> str | None:
        version = _read_text(self.spark, self._pointer(name))
        return join_path(self.root, name, version) if version else None

    def exists(self, name: str) -> bool:
        return self.version_path(name) is not None

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new live version of ``name`` and return it read back."""
        version = f"v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        target = join_path(self.root, name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        _write_text_atomic(self.spark, self._pointer(name), version)
        return self.spark.read.parquet(target)

    def read(self, name: str) -> DataFrame:
        path = self.version_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has not been published under {self.root}")
        return self.spark.read.parquet(path)

    def get_or_build(self, name: str, build) -> DataFrame:
        """Read ``name`` if published, else publish ``build()`` first."""
        if self.exists(name):
            return self.read(name)
        with shuffles_released(self.spark):
            return self.publish(name, build())

    def write_marker(self, name: str, text: str) -> None:
        _write_text_atomic(self.spark, join_path(self.root, name), text)

    def read_marker(self, name: str) -> str | None:
        return _read_text(self.spark, join_path(self.root, name))


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of a file, or of the files in a folder; [] when there is none."""
    if is_local_path(spark, path):
        p = local_path(path)
        found = os.scandir(p) if os.path.isdir(p) else [p] if os.path.exists(p) else []
        return sorted((os.path.basename(f), os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in found)
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath))


def data_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Short digest of a data folder's feeds, which changes when a file of one does."""
    files = [(name, _files(spark, join_path(data_dir, f"{name}.parquet"))) for name in sorted(names)]
    return hashlib.sha1(repr((data_dir.rstrip("/"), files)).encode()).hexdigest()[:16]


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder ([] when it does not exist)."""
    if is_local_path(spark, path):
        p = local_path(path)
        return sorted(os.listdir(p)) if os.path.isdir(p) else []
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))
