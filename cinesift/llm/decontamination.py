"""Benchmark decontamination: find test items inside training documents.

A document is a candidate for an item if they share a seed, a sequence of four
words.  The words around the seeds are then aligned with the item by
Smith-Waterman, so that a copy with words changed, added or left out still
scores high.  Only passages with too few of the item's words to reach the least
score are left out before.

The benchmark is taken in blocks of bounded size, each held by every task
while it reads the corpus; a larger benchmark takes more passes, not more
memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.common import document_key, read_table, tidy

SEED_WORDS = 4
#: Share of the best possible alignment score from which a document is contaminated.
LEAST_SCORE = 0.6
MATCH, MISMATCH, GAP = 2, -1, -1
#: Characters of benchmark text that a task holds at a time.
BLOCK_CHARS = 32_000_000

PASSAGES = "doc_id long, doc_key long, item_id long, score double, first_word long, end_word long"
WORDS = re.compile(r"[^\W_]+")


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def seed_codes(ids: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` word ids."""
    codes = np.zeros(max(0, len(ids) - size + 1), np.uint64)
    for k in range(size):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + len(codes)].astype(np.uint64) + np.uint64(1)
    return (codes ^ (codes >> np.uint64(31))).view(np.int64)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Score of the best local alignment and where in the passage it ends (exclusive)."""
    gaps = np.arange(len(passage) + 1) * -GAP
    row, best, stop = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        fresh = np.zeros_like(row)
        fresh[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(fresh, 0) + gaps) - gaps, 0)
        if row.max() > best:
            best, stop = float(row.max()), int(row.argmax())
    return best, stop


class BenchmarkBlock:
    """Words, seeds and items of one block of the benchmark."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        texts = [(i, words(t)) for i, t in items]
        self.items = [(i, np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in t])) for i, t in texts if t]
        self.seeds: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for number, (_, ids) in enumerate(self.items):
            size = min(SEED_WORDS, len(ids))
            for code in dict.fromkeys(seed_codes(ids, size).tolist()):
                self.seeds[size][code].append(number)
        self.seeds = {size: dict(found) for size, found in self.seeds.items()}
        self.codes = {size: np.sort(np.fromiter(found, np.int64)) for size, found in self.seeds.items()}
        self.bags = [np.unique(ids, return_counts=True) for _, ids in self.items]

    def may_reach(self, number: int, passage: np.ndarray) -> bool:
        """Whether a passage has enough of an item's words for the least score, in whatever order."""
        known, counts = self.bags[number]
        at = np.minimum(np.searchsorted(known, passage), len(known) - 1)
        there = np.bincount(at[known[at] == passage], minlength=len(known))
        return np.minimum(there, counts).sum() * MATCH >= LEAST_SCORE * MATCH * len(self.items[number][1])

    def candidates(self, text: str | None) -> Iterator[tuple[int, int, np.ndarray]]:
        """(item number, first word, word ids) of each passage that shares seeds with an item."""
        ids = np.fromiter(map(self.vocabulary.get, found := words(text), [-1] * len(found)), np.int64, len(found))
        for size, codes in self.codes.items():
            at = np.flatnonzero(np.convolve(ids < 0, np.ones(size, int), "valid") == 0) if len(ids) >= size else []
            if not len(at):
                continue
            here = seed_codes(ids, size)[at]
            known = codes[np.minimum(np.searchsorted(codes, here), len(codes) - 1)] == here
            places = defaultdict(list)
            for place, code in zip(at[known].tolist(), here[known].tolist()):
                for number in self.seeds[size][code]:
                    places[number].append(place)
            for number, hits in places.items():
                length, start = len(self.items[number][1]), 0
                for k in range(1, len(hits) + 1):
                    if k == len(hits) or hits[k] - hits[k - 1] > length:
                        first = max(0, hits[start] - length)
                        yield number, first, ids[first:hits[k - 1] + size + length]
                        start = k


def _search(documents: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """Aligned passages of one block of items."""
    block = documents.sparkSession.sparkContext.broadcast(items)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BenchmarkBlock(block.value)
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(column.to_pylist() for column in batch.columns)):
                for number, first, passage in known.candidates(text):
                    if not known.may_reach(number, passage):
                        continue
                    item_id, item = known.items[number]
                    best, stop = align(item, passage)
                    if best >= LEAST_SCORE * MATCH * len(item):
                        _, size = align(item[::-1], passage[:stop][::-1])
                        rows.append((doc_id, key, item_id, best / (MATCH * len(item)), first + stop - size, first + stop))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                ["doc_id", "doc_key", "item_id", "score", "first_word", "end_word"])

    return documents.select(F.col("doc_id").cast("long"), document_key(documents), "text").mapInArrow(tidy(find), PASSAGES)


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of documents that copy a benchmark item, edited or not.

    Returns (doc_id, doc_key, item_id, score, first_word, end_word), one row for
    each passage; ``doc_key`` is a key of id and text, and documents without any have no row.  ``score`` is 1 for an exact
    copy.  Items and documents without words match nothing; an item of fewer
    than four words is its own seed.  Repeated rows are reported once.
    """
    spark = documents.sparkSession
    texts = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").distinct()
    blocks = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = []
    for k in range(blocks):
        items = texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        found.append(_search(documents, [tuple(r) for r in items]))
    empty = spark.createDataFrame([], PASSAGES)
    return reduce(DataFrame.unionByName, found, empty).distinct()


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    found = find_contamination(documents, benchmark).select(F.col("doc_key").alias("leak_key")).distinct()
    return documents.join(found, document_key(documents) == found["leak_key"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("doc_key")
