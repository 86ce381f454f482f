"""Removal of runs of lines that an earlier document has already.

Every run of lines with at least fifty words holds a fingerprint: of the
shorter runs inside it, the one with the least hash.  Equal runs so have equal
fingerprints, and only places whose fingerprint occurs twice are looked at.
From there a match is extended over all runs of fifty words around it, the
shortest from each line and the shortest up to each line, which together reach
its first and its last line.  Every run that occurs earlier, in document order,
is removed; runs that touch or overlap are removed as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.llm.common import document_key, read_table, stored, tidy

#: Words of the shortest run that is removed, and of a fingerprint.
RUN_WORDS = 50
FINGERPRINT_WORDS = 25


def run_ends(words: np.ndarray, least: int) -> np.ndarray:
    """For each line, the end (exclusive) of the shortest run from it with ``least`` words; -1 if there is none."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + least)
    return np.where(ends < len(total), ends, -1)


def run_starts(words: np.ndarray, least: int) -> np.ndarray:
    """For each end (exclusive) from 0 on, the start of the shortest run up to it with ``least`` words; -1 if there is none."""
    total = np.concatenate([[0], np.cumsum(words)])
    return np.searchsorted(total, total - least, side="right") - 1


def digest(lines: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(lines.tobytes()) - 2 ** 63


def fingerprints(lines: np.ndarray, words: np.ndarray) -> dict[int, int]:
    """Selected lines and the digests of the runs that start there."""
    short, ends = run_ends(words, FINGERPRINT_WORDS), run_ends(words, RUN_WORDS)
    digests = [digest(lines[i:e]) if e >= 0 else 0 for i, e in enumerate(short.tolist())]
    chosen = {}
    for start, end in enumerate(ends.tolist()):
        if end >= 0:
            inside = [k for k in range(start, end) if 0 <= short[k] <= end]
            # Every place of the least digest, so that equal runs choose alike.
            least = min(digests[k] for k in inside)
            chosen.update({k: least for k in inside if digests[k] == least})
    return chosen


def runs_around(lines: np.ndarray, words: np.ndarray, places: list[int]) -> Iterator[tuple[bytes, int, int]]:
    """Digest, start and end of each fifty-word run, shortest from its start or up to its end, that holds one of the fingerprints."""
    short, ends, starts = run_ends(words, FINGERPRINT_WORDS), run_ends(words, RUN_WORDS), run_starts(words, RUN_WORDS)
    runs = set()
    for place in places:
        start = place
        while start >= 0 and (ends[start] < 0 or ends[start] >= short[place]):
            if ends[start] >= 0:
                runs.add((start, int(ends[start])))
            start -= 1
        end = int(short[place])
        while end < len(starts) and starts[end] <= place:
            if starts[end] >= 0:
                runs.add((int(starts[end]), end))
            end += 1
    for start, end in sorted(runs):
        yield xxhash.xxh3_128_digest(lines[start:end].tobytes()), start, end


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers, hashes and word counts of the lines that hold words."""
    for batch in batches:
        numbers, hashes, words = [], [], []
        for text in batch.column("text").to_pylist():
            lines = [(i, xxhash.xxh3_64_intdigest(line.strip()) - 2 ** 63, len(line.split()))
                     for i, line in enumerate((text or "").split("\n")) if line and not line.isspace()]
            for column, values in zip((numbers, hashes, words), zip(*lines) if lines else ((), (), ())):
                column.append(values)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("doc_key"), pa.array(numbers, pa.list_(pa.int32())),
             pa.array(hashes, pa.list_(pa.int64())), pa.array(words, pa.list_(pa.int32()))],
            ["doc_id", "doc_key", "numbers", "lines", "words"])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(value, key, place)
                for key, lines, words in zip(*(batch.column(c).to_pylist() for c in ("doc_key", "lines", "words")))
                for place, value in fingerprints(np.array(lines, np.int64), np.array(words, np.int64)).items()]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.int32())], ["fingerprint", "doc_key", "place"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            lines, words, numbers = np.array(r["lines"], np.int64), np.array(r["words"], np.int64), r["numbers"]
            rows += [(run, r["doc_id"], r["doc_key"], numbers[start], numbers[end - 1], int(words[start:end].sum()))
                     for run, start, end in runs_around(lines, words, r["places"])]
        columns = list(zip(*rows)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
            pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
            ["run", "doc_id", "doc_key", "first_line", "last_line", "words"])


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of lines to remove: (doc_id, doc_key, first_line, last_line, kept_in).

    Lines count from 0 and are compared without the white space around them;
    lines without words are passed over.  The first occurrence, by doc_id and
    then line, stays; ``kept_in`` is the document that has it.  Null ids come
    first.  A null or empty text has no lines.
    """
    lines = stored(documents.select(F.col("doc_id").cast("long"), document_key(documents), "text").mapInArrow(
        tidy(_lines), "doc_id long, doc_key long, numbers array<int>, lines array<long>, words array<int>")
        .filter(F.size("lines") > 0), "lines")
    lines = lines.dropDuplicates(["doc_key"])
    marks = stored(lines.select("doc_key", "lines", "words").mapInArrow(
        tidy(_fingerprints), "fingerprint long, doc_key long, place int"), "line-fingerprints")
    shared = marks.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1").select("fingerprint")
    places = marks.join(shared, "fingerprint").groupBy("doc_key").agg(F.collect_set("place").alias("places"))
    runs = stored(lines.join(places, "doc_key").mapInArrow(
        tidy(_runs), "run binary, doc_id long, doc_key long, first_line int, last_line int, words int"), "line-runs")
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "doc_key", "first_line")).alias("first"),
                                    F.count("*").alias("n")).filter("n > 1").drop("n")
    later = runs.join(first, "run").filter(F.struct("doc_id", "doc_key", "first_line") != F.col("first"))
    order = Window.partitionBy("doc_key").orderBy("first_line", "last_line")
    before = F.max("last_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = later.withColumn("opens", F.coalesce(F.col("first_line") > before + 1, F.lit(True)).cast("int"))
    numbered = opened.withColumn("removal", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc_id", "doc_key", "removal").agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"),
        F.min("first.doc_id").alias("kept_in")).drop("removal")


def remove_repeated_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated runs cut out of ``text``, and ``n_chars``, if there, counted anew.

    A document that consisted of such runs only is dropped.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, removals: pd.Series) -> pd.Series:
        def one(text: str, runs) -> str | None:
            lines = text.split("\n")
            for run in sorted(runs, key=lambda r: -r["first_line"]):
                del lines[run["first_line"]:run["last_line"] + 1]
            rest = "\n".join(lines)
            return rest if rest.strip() else None
        return pd.Series([t if r is None else one(t, r) for t, r in zip(texts, removals)], dtype=object)

    removed = repeated_runs(documents).groupBy("doc_key").agg(F.collect_list(F.struct("first_line", "last_line")).alias("removals"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), document_key(documents))
    rows = rows.join(removed, "doc_key", "left").withColumn(
        "text", F.when(F.col("removals").isNull(), F.col("row.text")).otherwise(cut("row.text", "removals")))
    rows = rows.filter(F.col("removals").isNull() | F.col("text").isNotNull())
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[fresh.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of at least fifty words that an earlier document has, and where it stays."""
    return repeated_runs(read_table(spark, data_dir, "documents")).select(
        "doc_id", "first_line", "last_line", "kept_in")
