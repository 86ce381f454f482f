"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "cinesift") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, checkpoints and saved models.

    It is the checkpoint folder as it was named, by ``spark.checkpoint.dir`` or
    ``setCheckpointDir``.  Spark itself works in a folder below that has a new name
    in every application; what is kept here is found again by the next one.  A
    local session without any gets a new temporary folder; a cluster needs one
    that all its machines share.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="cinesift-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """While this lasts, a query's shuffle files are deleted when the query ends.

    Otherwise they stay until the driver happens to collect garbage, so that a job of many
    queries holds the files of all of them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Whether a path lies on this machine; one without a scheme is in the session's default file system."""
    if path.startswith("/"):
        return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").startswith("file:")
    return path.startswith("file:")


def local_path(path: str) -> str:
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs that run pandas code inside tasks need ``cinesift`` on the
    executors; when it is not installed there, a zip of the package is
    added to the application's Python files.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="cinesift-pkg-")
    archive = os.path.join(out_dir, "cinesift.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
