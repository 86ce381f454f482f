"""Fingerprints of documents that tell how much of one text another one holds.

A text's shingles are its 12-byte strings.  The fingerprint keeps every shingle hash
below a fixed fraction of the hash range, so its length follows the text's, and a
short note can be looked for in a long book: both kept the same part of the range.
Texts with few hashes there keep their smallest ones up to a fixed number, which
makes short texts comparable.  Fingerprints merge: what the union of two texts'
shingles would keep follows from what each has kept.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cinesift.llm.common import read_table

SHINGLE = 12
#: Hashes have 48 bits; those in the first 64th of their range are kept, and 48 in any case.
RANGE = 1 << 48
KEPT_BELOW = RANGE // 64
LEAST = 48
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def sketch(text: str | None) -> np.ndarray:
    """The kept hashes of a text's distinct shingles in ascending order; A-Z count as a-z.

    A text shorter than a shingle is one shingle; null and empty texts have none.
    """
    data = (text or "").encode().translate(LOWER)
    if not data:
        return np.zeros(0, np.uint64)
    padded = data.ljust(SHINGLE, b"\0")
    count = len(padded) - SHINGLE + 1
    # Two overlapping 8-byte words cover each shingle.
    first, last = (np.ndarray(count, "<u8", padded, at, (1,)) for at in (0, SHINGLE - 8))
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + (last ^ last >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (mixed ^ mixed >> np.uint64(32)) >> np.uint64(16)
    below = max(KEPT_BELOW, 2 * LEAST * RANGE // count)
    while True:
        found = np.unique(hashes[hashes < below])
        if len(found) >= LEAST or below >= RANGE:
            return kept(found)
        below *= 4


def kept(hashes: np.ndarray) -> np.ndarray:
    """Of sorted distinct hashes, those a fingerprint keeps."""
    return hashes[:max(LEAST, int(np.searchsorted(hashes, KEPT_BELOW)))]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of all shingles of two texts together."""
    return kept(np.union1d(a, b))


def complete_below(hashes: np.ndarray) -> int:
    """Up to where a sketch has every hash of its text."""
    return RANGE if len(hashes) < LEAST else max(KEPT_BELOW, int(hashes[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of the text with fewer of them that the other text has, too.

    1 for two texts without shingles, 0 if only one has none or has none in the range that both kept.
    """
    if not len(a) and not len(b):
        return 1.0
    below = min(complete_below(a), complete_below(b))
    a, b = a[:np.searchsorted(a, below)], b[:np.searchsorted(b, below)]
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, min(len(a), len(b)))


def packed(hashes: np.ndarray) -> str:
    """A sketch as text, eight characters a hash."""
    return b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def unpacked(text: str) -> np.ndarray:
    hashes = np.zeros((len(text) // 8, 8), np.uint8)
    hashes[:, 2:] = np.frombuffer(b64decode(text), np.uint8).reshape(-1, 6)
    return hashes.reshape(-1).view(">u8").astype(np.uint64)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Column function: the fingerprint of each text; empty for null and empty texts."""
    return pd.Series([packed(sketch(text)) for text in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: the containment that two fingerprints show."""
    return pd.Series([containment(unpacked(x or ""), unpacked(y or "")) for x, y in zip(a, b)], dtype=float)


@F.pandas_udf(StringType())
def merged_fingerprint(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column function: the fingerprint of two fingerprints' texts together."""
    return pd.Series([packed(merged(unpacked(x or ""), unpacked(y or ""))) for x, y in zip(a, b)], dtype=object)


def in_ring_order(documents: DataFrame) -> DataFrame:
    """Rows (part, edge, doc_id, text) dealt out by ranges of doc_id and sorted in them.

    Behind each range follows, marked as edge, the row that comes next in the whole table;
    behind the last range, the first row of all.  Texts are shuffled once.  Null ids come first,
    and rows that share an id are in the order of their texts.
    """
    spark = documents.sparkSession
    at = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    keyed = documents.select(F.col("doc_id").cast("long"), "text").withColumn("at", at)
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = keyed.select(F.col("at").cast("double").alias("place"))
    cuts = places.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [float("-inf"), *sorted(set(cuts) | {0.0}), float("inf")]
    parts = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        keyed.withColumn("place", F.col("at").cast("double"))).withColumn("part", F.col("range").cast("int"))
    firsts = sorted(map(tuple, parts.groupBy("part").agg(F.min("at")).collect()))  # one row a range
    edges = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    before = spark.createDataFrame(edges, "first long, before int")
    targets = F.array(F.struct("part", F.lit(False).alias("edge")), F.struct(F.col("before").alias("part"), F.lit(True).alias("edge")))
    dealt = (parts.join(F.broadcast(before), F.col("at") == F.col("first"), "left")
             .select("at", "doc_id", "text", F.explode(F.when(F.col("before").isNull(), F.slice(targets, 1, 1)).otherwise(targets)).alias("to")))
    return (dealt.select("to.part", "to.edge", "at", "doc_id", "text").repartition("part")
            .sortWithinPartitions("part", "edge", "at", "text").drop("at"))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """How fingerprints hold up when the last quarter of each text is replaced by the next document's start.

    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), one
    row for every row of ``documents``; the next document is the one with the next doc_id, the first one for
    the last.  near_edited and near_next are the containment between a document's fingerprint and that of its
    edited text, or of the next document.  Null texts count as empty.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before: its range, id, text and sketch; none behind an edge
        for batch in batches:
            rows = []
            for part, edge, doc_id, text in zip(*(batch.column(i) for i in range(4))):
                part, edge, doc_id, text = part.as_py(), edge.as_py(), doc_id.as_py(), text.as_py() or ""
                if edge and last is None:
                    continue
                hashes = sketch(text)
                if last is not None and last[0] == part:
                    _, its_id, its_text, its_hashes = last
                    changed = len(its_text) // 4
                    edited = its_text[:len(its_text) - changed] + text[:changed]
                    edited_hashes = sketch(edited) if changed else its_hashes
                    rows.append((its_id, len(its_text), hashlib.sha256(edited.encode()).hexdigest(), packed(its_hashes),
                                 packed(edited_hashes), containment(its_hashes, edited_hashes), containment(its_hashes, hashes)))
                last = None if edge else (part, doc_id, text, hashes)
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in rows], RESULT)

    return in_ring_order(documents).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, beside those of their edited texts."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
