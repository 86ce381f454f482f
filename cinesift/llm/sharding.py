"""Assignment of records to weighted shards by rendezvous hashing.

Each record draws a number for every shard from a hash of its key and the
shard's index, and goes where its draw is best.  A shard added at the end only
wins records from the others, and a removed one only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.llm.common import read_table, stored

SHARDS = 40
#: Bytes that a record takes in a shard besides its text.
RECORD_OVERHEAD = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Index of the shard of ``key``; shares follow the positive ``weights``."""
    scale = float(2 ** 53)

    def draw(weight: Column, index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, index), 11) + F.lit(0.5)) / F.lit(scale)
        return F.struct((-weight / F.log(uniform)).alias("score"), index.alias("shard"))

    shares = F.array(*[F.lit(float(w)) for w in weights])
    return F.array_max(F.transform(shares, draw))["shard"].cast("int")


def assign_shards(documents: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Shard and slot of every document.

    Returns (doc_id, size, text_crc32, law, shard, slot, grown_shard).  Slots
    count from 0 within a shard without gaps.  ``grown_shard`` is the shard
    under the weights ``grown``.  A null text counts as empty; documents with
    a null id share one shard; repeated rows get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = stored(documents.select(
        "doc_id", (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row")), "sharded")
    # Rows are numbered within the part that wrote them, so that a shard of any
    # size, or a key with a third of all rows, is numbered by many tasks.
    placed = placed.withColumn("part", F.shiftright("row", 33))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (placed.withColumn("within", within).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("start") + F.col("within") - 1).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over equal shards, and their place if one more is added."""
    return assign_shards(read_table(spark, data_dir, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1))
