"""Near-duplicate documents by HyperMinHash and checks on full shingle sets.

The shingle hashes of a document fall into buckets, and each bucket keeps its
least hash in one byte: the number of leading zeros and the first bits behind
them.  Bands of buckets bring documents together that may be near copies.  The
share of equal buckets, corrected for different hashes that give equal bytes,
estimates their similarity, and pairs that may reach the threshold are
confirmed on their full sets.

Documents with equal sets are one node.  Links are confirmed in two rounds:
first the most similar partner of each node in each band, which joins most
groups of copies, then every other possible pair whose ends are still apart.
No link between components is lost, and few pairs inside one are looked at.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.llm.common import document_key, read_table, stored, tidy
from cinesift.llm.components import connected_components

SHINGLE_WORDS = 5
#: Two documents are linked if 100 * |A & B| >= percent * |A | B|: in the list of
#: groups from the first percentage, and where one of each group stays from the second.
LISTED_PERCENT, REMOVED_PERCENT = 85, 80
BUCKETS = 240
MANTISSA_BITS = 3
#: Hashes that fill all buckets but one in some fifty sketches.
HASHES_OF_A_SKETCH = 10 * BUCKETS
#: Sets of fewer shingles are small.  A line in common is a large share of one, so that
#: narrow bands would bring many of them together: they get two sketches and wide bands.
SMALL_BELOW = 300
#: Share of the pairs just at the threshold that may have no band in common.
MISSED = 2e-5
#: An estimate lies so many standard deviations below the true similarity once in some hundred thousand pairs.
DEVIATIONS = 4.5
#: Nodes of a band that are compared in one task.
BLOCK = 1000
#: Texts or sets that a task hands on at once.
PART_ROWS = 500

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}
MIX = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint64(2 ** 64 - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; of all its words if there are fewer."""
    words = WORDS.findall((text or "").translate(UPPER))
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total * MIX + hashes[k:k + len(total)])
    return np.unique(total)


def registers(hashes: np.ndarray, turn: int = 0) -> np.ndarray:
    """The compressed least hash of each bucket; 0 where a bucket is empty, which is rare.

    A small set is hashed again, round by round, until it has filled the
    buckets; in each bucket the first round that reaches it counts.
    """
    hashes = mixed(hashes + np.uint64(turn)) if turn else hashes
    rounds = np.arange(-(-HASHES_OF_A_SKETCH // len(hashes)), dtype=np.uint64)[:, None]
    hashes = mixed(hashes + rounds * MIX)
    bucket = (hashes % np.uint64(BUCKETS)).astype(int)
    rest = mixed(hashes + MIX) >> np.uint64(12)  # 52 bits, exact as a float
    least = np.full(BUCKETS, EMPTY)
    np.minimum.at(least, bucket.ravel(), (rest + (rounds << np.uint64(52))).ravel())
    used = least < EMPTY
    fraction, exponent = np.frexp(np.maximum((least[used] % np.uint64(2 ** 52)).astype(float), 1.0))
    zeros = np.minimum(52 - exponent, 2 ** (8 - MANTISSA_BITS) - 2)
    mantissa = ((fraction * 2 - 1) * 2 ** MANTISSA_BITS).astype(int)
    out = np.zeros(BUCKETS, np.uint8)
    out[used] = (zeros + 1) * 2 ** MANTISSA_BITS + mantissa
    return out


def chance_of_equal_bytes() -> float:
    """How often the least hashes of two unlike buckets give the same byte."""
    return sum(4.0 ** -z for z in range(1, 30)) / 2 ** MANTISSA_BITS


def sketch(hashes: np.ndarray) -> bytes:
    """Registers of a set; of a small one twice, by two ways of hashing."""
    turns = (0, 1) if len(hashes) < SMALL_BELOW else (0,)
    return b"".join(registers(hashes, turn).tobytes() for turn in turns)


class Threshold:
    """Bands and margins with which pairs of at least ``percent`` similarity are found."""

    def __init__(self, percent: int):
        self.percent = percent
        same = chance_of_equal_bytes()
        equal = percent / 100 + (1 - percent / 100) * same

        def width(buckets: int) -> int:
            """Buckets of the widest bands that miss few enough pairs."""
            return max((w for w in range(1, BUCKETS) if BUCKETS % w == 0 and (1 - equal ** w) ** (buckets // w) <= MISSED), default=1)

        def margin(buckets: int) -> float:
            return DEVIATIONS * math.sqrt(equal * (1 - equal) / buckets) / (1 - same)

        # Two small sets have twice as many buckets to compare.
        self.narrow, self.wide = width(BUCKETS), width(2 * BUCKETS)
        self.margin, self.margin_of_small = margin(BUCKETS), margin(2 * BUCKETS)
        # Linked documents differ less in size than the two limits, so that they always share a kind of band.
        self.narrow_from = SMALL_BELOW * percent // 100

    def bands(self, row: bytes, size: int) -> list[int]:
        """A number for each band with a used bucket of a set of ``size`` shingles, different for each band."""
        kinds = [(self.wide, row)] * (size < SMALL_BELOW) + [(self.narrow, row[:BUCKETS])] * (size >= self.narrow_from)
        return [xxhash.xxh3_64_intdigest(row[k:k + width], seed=k * BUCKETS + width) - 2 ** 63
                for width, row in kinds for k in range(0, len(row), width) if row[k:k + width].strip(b"\0")]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and registers of each document's shingle set; documents of equal sets are one node."""
    for batch in batches:
        sizes, nodes, rows = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            sizes.append(len(found))
            nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            rows.append(sketch(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("doc_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
             pa.array(rows, pa.binary())], ["doc_id", "doc_key", "n_shingles", "node", "registers"])


def _banded(threshold: Threshold) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes = [], []
            for node, row, size in zip(*(batch.column(c).to_pylist() for c in ("node", "registers", "n_shingles"))):
                found = threshold.bands(row, size)
                keys += found
                nodes += [node] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(nodes, pa.int64())], ["band", "node"])

    return banded


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """The rows of each block, from rows sorted by block."""
    key, rest = ["band", "low", "high"], None
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        starts = np.flatnonzero((rows[key] != rows[key].shift()).any(axis=1))
        for start, stop in zip(starts, starts[1:]):
            yield rows.iloc[start:stop]
        rest = rows.iloc[starts[-1]:] if len(starts) else None
    if rest is not None:
        yield rest


def _likely_pairs(only_best: bool, threshold: Threshold) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of each block whose estimated similarity may reach the threshold.

    ``only_best`` gives each node its most similar partner alone.
    """
    same = chance_of_equal_bytes()

    def counts(row: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets that either set uses, and those whose bytes are equal."""
        return ((row > 0) | (others > 0)).sum(1), ((row == others) & (row > 0)).sum(1)

    def compare(block: pd.DataFrame) -> Iterator[tuple[int, int]]:
        low, high = block["low"].iat[0], block["high"].iat[0]
        nodes, components, chunks = (block[c].to_numpy() for c in ("node", "component", "chunk"))
        rows = np.frombuffer(b"".join(row.ljust(2 * BUCKETS, b"\0") for row in block["registers"]), np.uint8).reshape(-1, 2 * BUCKETS)
        small = block["registers"].str.len().to_numpy() > BUCKETS
        band, own = block["band"].iat[0], {}

        def bands_of(i: int) -> set[int]:
            if i not in own:
                own[i] = set(threshold.bands(block["registers"].iat[i], int(block["n_shingles"].iat[i])))
            return own[i]

        right = np.flatnonzero(chunks == high)
        for i in np.flatnonzero(chunks == low):
            others = right if only_best or low != high else right[right > i]
            others = others[components[others] != components[i]]
            if not len(others):
                continue
            both_small = small[i] & small[others]
            used, equal = counts(rows[i, :BUCKETS], rows[others, :BUCKETS])
            if both_small.any():
                more_used, more_equal = counts(rows[i, BUCKETS:], rows[others[both_small], BUCKETS:])
                used[both_small] += more_used
                equal[both_small] += more_equal
            estimate = (equal / used - same) / (1 - same)
            fits = estimate >= threshold.percent / 100 - np.where(both_small, threshold.margin_of_small, threshold.margin)
            if only_best:
                best = estimate.argmax()
                chosen = others[[best]] if fits[best] else []
            else:
                # A pair is given once, by the least of the bands that bring it together.
                chosen = [j for j in others[fits] if min(bands_of(i) & bands_of(j)) == band]
            for j in chosen:
                yield (nodes[i], nodes[j]) if nodes[i] < nodes[j] else (nodes[j], nodes[i])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            if found := set(compare(block)):
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return pairs


def _in_parts(batches: Iterator[pa.RecordBatch], key: str, column: str, out: str,
              change: Callable[[pa.Scalar], bytes]) -> Iterator[pa.RecordBatch]:
    """``column`` changed value by value, handed on in small parts, so that long values don't add up in memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, PART_ROWS):
            part = batch.slice(first, PART_ROWS)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(map(change, part.column(column)), pa.binary())], [key, out])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the way to their nodes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return _in_parts(batches, "doc_key", "text", "packed", lambda text: compress((text.as_py() or "").encode()))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle set of each compressed text."""
    expand = zstandard.ZstdDecompressor().decompress
    return _in_parts(batches, "node", "packed", "shingles", lambda text: shingles(expand(text.as_py()).decode()).tobytes())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        def check(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= percent * (len(x) + len(y) - common)
        return pd.Series([check(a, b) for a, b in zip(left, right)], dtype=bool)

    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return joined.filter(linked("x", "y")).select("a", "b")


def grouped(documents: DataFrame, percent: int) -> DataFrame:
    """(doc_id, doc_key, n_shingles, component) of every row of ``documents``.

    Rows of one component are those that links of at least ``percent``
    similarity reach; ``component`` is null
    for a text that is null or has no words, as it is linked with nothing.
    ``doc_key`` is equal for rows that repeat both id and text.
    """
    threshold = Threshold(percent)
    documents = documents.select(F.col("doc_id").cast("long"), "text", document_key(documents))
    sketches = stored(documents.mapInArrow(
        tidy(_sketch), "doc_id long, doc_key long, n_shingles long, node binary, registers binary"), "sketches")
    digests = sketches.filter("node is not null").groupBy("node").agg(
        F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"), F.min("doc_key").alias("doc_key"))
    # From here on a node is a number, which is cheaper to group and join than its digest.
    digests = stored(digests.withColumnRenamed("node", "digest").withColumn("node", F.monotonically_increasing_id()), "nodes")
    nodes = digests.drop("digest")
    banded = stored(nodes.select("node", "registers", "n_shingles").mapInArrow(tidy(_banded(threshold)), "band long, node long"), "bands")
    shared = (banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                         F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).filter("n > 1"))
    # Copies share many bands; for a first look, one of the bands with the same nodes is enough.
    least = F.min("band").over(Window.partitionBy("n", "x", "y"))
    shared = shared.select("band", "n", (F.col("band") == least).alias("alone"))
    chunk = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)).cast("int")
    members = stored(banded.join(shared, "band").withColumn("chunk", chunk), "band-members")

    def sets_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes.select("node", "doc_key"), "node")
        texts = documents.select("doc_key", "text").mapInArrow(tidy(_packed), "doc_key long, packed binary")
        texts = texts.join(wanted, "doc_key").dropDuplicates(["node"]).select("node", "packed")
        return stored(texts.mapInArrow(tidy(_full_sets), "node long, shingles binary"), "shingle-sets")

    def likely(components: DataFrame, only_best: bool) -> DataFrame:
        # Registers are only sent to bands whose nodes are still apart.
        rows = (members.filter("alone") if only_best else members).join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        apart = rows.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
        rows = rows.join(apart.select("band"), "band").join(nodes.select("node", "registers", "n_shingles"), "node")
        other = F.col("chunk") if only_best else F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / BLOCK).cast("int") - 1))
        blocks = rows.withColumn("other", other).select("band", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                                                        "chunk", "node", "component", "registers", "n_shingles")
        return (blocks.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
                .mapInArrow(tidy(_likely_pairs(only_best, threshold)), "a long, b long").distinct())

    def component_of_each(components: DataFrame) -> DataFrame:
        """(node, component) of all nodes, those without links being their own component."""
        return nodes.select("node").join(components, "node", "left").select("node", F.coalesce("component", "node").alias("component"))

    none = documents.sparkSession.createDataFrame([], "node long, component long")
    tried = stored(likely(none, True), "near-pairs")
    first = stored(component_of_each(connected_components(_confirmed(tried, sets_of(tried), percent))), "near-components")
    # What is found now only links components with each other.
    tried = stored(likely(first, False).join(tried, ["a", "b"], "left_anti"), "near-pairs")
    between = (_confirmed(tried, sets_of(tried), percent)
               .join(first.select(F.col("node").alias("a"), F.col("component").alias("x")), "a")
               .join(first.select(F.col("node").alias("b"), F.col("component").alias("y")), "b"))
    joined = connected_components(between.select(F.col("x").alias("a"), F.col("y").alias("b")))
    last = first.join(joined.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left")
    found = digests.select("digest", "node").join(last, "node").select(
        F.col("digest").alias("node"), F.coalesce("joined", "component").alias("component"))
    return sketches.join(found, "node", "left").select("doc_id", "doc_key", "n_shingles", "component")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``documents``.

    ``component_id`` is the least doc_id among a document's near copies and
    their near copies, itself included.  Rows that repeat a document have its
    component each; null ids count only where there is no other.
    """
    rows = grouped(documents, LISTED_PERCENT)
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near copies, the one with the least id.

    Rows without words all stay.
    """
    rows = stored(grouped(documents, REMOVED_PERCENT).filter("component is not null"), "near-groups")
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "doc_key")).alias("first"))
    repeats = rows.groupBy("doc_key").agg(F.count("*").alias("n")).filter("n > 1").select("doc_key")
    gone = rows.join(first, "component").filter(F.struct("doc_id", "doc_key") != F.col("first")).select("doc_key").distinct()
    gone, repeats = gone.withColumnRenamed("doc_key", "near_key"), repeats.withColumnRenamed("doc_key", "near_key")
    left = documents.join(gone, document_key(documents) == gone["near_key"], "left_anti")
    same = document_key(left) == repeats["near_key"]
    return left.join(repeats, same, "left_anti").unionByName(
        left.join(repeats, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
