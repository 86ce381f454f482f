"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.session import join_path, ship_package, work_root


#: Bytes of a batch that Spark hands to a Python task.  Spark's own bound is far higher, and ten
#: thousand long texts or shingle sets at once would take a large share of an executor.
BATCH_BYTES = 4 * 2 ** 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; also prepares the session for Python tasks.

    It makes this package importable in them and bounds the bytes of their batches.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read files that every executor reaches, so a lost
    executor costs a task and not the work done before this table.
    """
    spark = df.sparkSession
    path = join_path(work_root(spark), "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` of a task's batches, which gives back at its end the memory it has used.

    Python workers are reused, and one that keeps its freed memory takes it from the next task's.
    """
    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # of the GNU C library
                trim(0)

    return run


def document_key(documents: DataFrame) -> Column:
    """A number for each different pair of id and text; rows that repeat both share it."""
    return F.xxhash64(documents["doc_id"].cast("long"), documents["text"]).alias("doc_key")
