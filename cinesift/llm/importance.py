"""Draw documents that resemble a target text collection, by importance resampling.

Every run of one or two words is a feature, counted in hashed buckets.  A bucket
that the target uses more than the corpus does has a positive gain; a document's
weight is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws documents in proportion to how much likelier the
target is to hold them.

The hash of a feature is the CRC-32 of its text.  Each document is scanned once,
keeping the running CRC at every word end.  The CRC of any run of words follows
from the two running values around it: moving the first one over the run's bytes,
a linear map over GF(2), and cancelling it from the second leaves the run's own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.common import read_table, stored

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z are lower-cased.
WORD_BYTES = bytes(b if chr(b).isdigit() or b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
BYTE_STEP = np.array([crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(crc32(b"\0"))
#: Characters handled together in a task, so that its arrays stay small.
CHUNK_CHARS = 2_000_000


def _shift_tables(levels: int = 6) -> np.ndarray:
    """What moving a CRC over d * 64**level bytes makes of each of its four bytes, for every digit d."""
    tables = np.zeros((levels, 64, 4, 256), np.uint32)
    tables[:, 0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    step = BYTE_STEP[tables[0, 0] & 255] ^ (tables[0, 0] >> 8)
    for level in range(levels):
        for digit in range(1, 64):
            tables[level, digit] = _moved(step, tables[level, digit - 1])
        step = _moved(step, tables[level, 63])
    return tables


def _moved(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC moved over as many bytes as ``sizes`` says."""
    crcs = crcs.copy()
    for level, tables in enumerate(SHIFTS.reshape(len(SHIFTS), -1)):
        digits = sizes >> 6 * level & 63
        moving = np.flatnonzero(digits)
        if not len(moving):
            continue
        values, at = crcs[moving], digits[moving] * 1024
        crcs[moving] = (tables[at + (values & 255)] ^ tables[at + (256 + (values >> 8 & 255))]
                        ^ tables[at + (512 + (values >> 16 & 255))] ^ tables[at + (768 + (values >> 24))])
    return crcs


def run_hashes(texts: Sequence[str | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, and the text number and CRC-32 of every run of up to ``longest`` words."""
    crcs, sizes, words = [], [], []
    for text in texts:
        pieces = b"\n ".join((text or "").encode().translate(WORD_BYTES).split()).splitlines()
        words.append(len(pieces))
        crc = 0
        crcs.append(0)
        crcs += [crc := crc32(piece, crc) for piece in pieces]
        sizes.append(0)
        sizes += map(len, pieces)
    counts = np.array(words, np.int64)
    behind = np.array(crcs, np.uint32)  # before the first word, then behind each word
    ends = np.cumsum(np.array(sizes, np.int64))
    owner = np.repeat(np.arange(len(counts)), counts + 1)
    place = np.arange(len(behind)) - np.repeat(np.cumsum(counts + 1) - counts - 1, counts + 1)
    # A run starts behind the space that follows the last word before it.
    after_space = ~(BYTE_STEP[(~behind ^ np.uint32(32)) & 255] ^ (~behind >> 8))
    before = np.where(place == 0, np.uint32(0), after_space)
    starts = ends + (place > 0)
    owners, hashes = [], []
    for length in range(1, longest + 1):
        first = np.flatnonzero(place[length:] >= length)
        last = first + length
        owners.append(owner[last])
        hashes.append(behind[last] ^ shifted(before[first], ends[last] - starts[first]))
    return counts, np.concatenate(owners), np.concatenate(hashes)


def chunks(texts: Sequence[str | None]) -> Iterator[Sequence[str | None]]:
    """The texts in order, in parts of about CHUNK_CHARS characters."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]


def feature_counts(documents: DataFrame, buckets: int = 10_000, longest: int = 2) -> DataFrame:
    """How many features of all texts fall into each bucket: (bucket, features).

    Each task adds up its own texts first, so at most ``buckets`` rows of a task are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in chunks(batch.column("text").to_pylist()):
                total += np.bincount(run_hashes(texts, longest)[2] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    counted = documents.select("text").mapInArrow(count, "bucket long, features long")
    return counted.groupBy("bucket").agg(F.sum("features").alias("features"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 2) -> np.ndarray:
    """A thousand times the log of how much more often the target uses each bucket, smoothed by one, floored."""
    (s, t) = (np.zeros(buckets), np.zeros(buckets))
    for counts, texts in ((s, documents), (t, target)):
        for bucket, features in feature_counts(texts, buckets, longest).collect():  # one row a bucket at most
            counts[bucket] = features
    corpus, wanted = float(s.sum()) + buckets, float(t.sum()) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * corpus / ((a + 1) * wanted))) for a, b in zip(s.tolist(), t.tolist())], np.int64)


def with_scores(documents: DataFrame, gains: np.ndarray, longest: int = 2, seed: int = 7) -> DataFrame:
    """``documents`` with n_words, n_features, weight and score; columns that have these names are replaced.

    The weight is the floored mean gain of a text's features, 0 without any, as for null and
    empty texts.  The score adds Gumbel noise that follows from ``seed`` and doc_id alone, so
    rows that share a doc_id, or have none, share their noise.
    """
    @F.pandas_udf("n_words long, n_features long, weight long")
    def measured(column: pd.Series) -> pd.DataFrame:
        parts = []
        for texts in chunks(column.tolist()):
            words, owners, hashes = run_hashes(texts, longest)
            features = np.bincount(owners, minlength=len(texts))
            # Sums of whole numbers far below 2**53 are exact in doubles.
            total = np.bincount(owners, gains[hashes % len(gains)], len(texts)).astype(np.int64)
            parts.append(np.stack([words, features, total // np.maximum(features, 1)], axis=1))
        return pd.DataFrame(np.concatenate(parts or [np.zeros((0, 3), np.int64)]), columns=["n_words", "n_features", "weight"])

    new = ("n_words", "n_features", "weight", "score")
    rows = documents.select(F.struct(*documents.columns).alias("row"), measured("text").alias("measured"))
    return rows.select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in new], "measured.*",
                       (F.col("measured.weight") + gumbel_noise(F.col("row.doc_id"), seed)).alias("score"))


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, floored, drawn by hashing the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def with_ranks(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` with their rank from 1 in a total order, found by all tasks together.

    The rows are dealt out by ranges of the order and numbered within them; the counts of
    the ranges before, one number for each task, give the rest.
    """
    numbered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("at", F.monotonically_increasing_id()), "ranges")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted(map(tuple, numbered.groupBy(part.alias("part")).count().collect()))
    before = dict(zip([p for p, _ in sizes], accumulate([n for _, n in sizes], initial=0)))
    offsets = rows.sparkSession.createDataFrame(list(before.items()), "part int, before long")
    return (numbered.withColumn("part", part.cast("int")).join(F.broadcast(offsets), "part")
            .withColumn("rank", F.col("before") + within + 1).drop("part", "before", "at"))


def resampling_ranks(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                     buckets: int = 10_000, longest: int = 2, seed: int = 7) -> DataFrame:
    """Which documents a draw of ``percent`` of them takes: (doc_id, n_features, weight, score, rank).

    One row for every row of ``documents``.  Only texts of ``least_words`` words or more take
    part; the highest scores are drawn, ties to the smaller doc_id, and ranked from 1.  All
    other rows, null and empty texts among them, have a null rank.
    """
    gains = bucket_gains(documents, target, buckets, longest)
    keyed = documents.select(F.col("doc_id").cast("long"), "text")
    scored = stored(with_scores(keyed, gains, longest, seed).drop("text"), "importance")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = with_ranks(scored.where(able), [F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")])
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (ranked.select(*columns, rank.alias("rank"))
            .unionByName(scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank"))))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             buckets: int = 10_000, longest: int = 2, seed: int = 7) -> DataFrame:
    """The drawn documents, with all their columns.

    The same draw as resampling_ranks, found by the score and id of the last one drawn, so that
    no text is shuffled; rows that repeat the last one's score and doc_id all stay.
    """
    gains = bucket_gains(documents, target, buckets, longest)
    keyed = documents.select(F.col("doc_id").cast("long"), "text")
    able = F.col("n_words") >= least_words
    scored = stored(with_scores(keyed, gains, longest, seed).where(able).select("doc_id", "score"), "importance")
    drawn = scored.count() * percent // 100
    last = with_ranks(scored, [F.desc("score"), F.asc("doc_id")]).where(F.col("rank") == drawn).first()
    if last is None:
        return documents.limit(0)
    rows = with_scores(documents.select(F.struct(*documents.columns).alias("document"), F.col("doc_id").cast("long"), "text"),
                       gains, longest, seed).where(able)
    ahead = F.col("doc_id").isNull() if last["doc_id"] is None else F.col("doc_id").isNull() | (F.col("doc_id") <= last["doc_id"])
    return rows.where((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & ahead)).select("document.*")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn for their likeness to the benchmark texts."""
    return resampling_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
