"""Removal of byte strings that occur more than once, with a sampled suffix array.

Every string of 200 bytes has a leading place of its own: where the hash of
the next 64 bytes is least.  Equal strings have it at the same distance from
their start, so it is enough to sort the suffixes that begin at such places,
about one in seventy.

Suffixes are range-partitioned by sampled splitters of their leading token (a
hash of their first 64 bytes) and of their context (all bytes that a string
with this leading place can have), sorted within each range and compared with
their neighbours.  Equal contexts are repeated as a whole.  Where only the
leading token is equal, a repeated string may end inside the context: these
contexts are brought together by token, and all their strings are sorted and
compared.  A token with more contexts than a task should hold has its strings
sorted by all tasks.  A group that reaches the edge of a range is taken to go
on behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.common import document_key, read_table, stored

LENGTH = 200
TOKEN = 64
#: Places where a string can lead.
PLACES = LENGTH - TOKEN + 1
#: Different contexts of one token that a task compares by itself.
TOKEN_CONTEXTS = 5_000
#: Contexts that a task compares at a time, if their tokens have no more.
TASK_CONTEXTS = 1_000


#: Odd numbers, each the base of one polynomial hash.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    both = []
    for b in (base, pow(base, -1, 2 ** 64)):
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class RangeHashes:
    """Hashes of any ranges of a byte string, each in constant time."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        size = 1 << max(16, int(len(data)).bit_length())
        powers, self.inverse = _powers(size, base)
        letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    count = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, fill, np.uint64)
    rows[:len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    back = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:count], ahead[width - 1:width - 1 + count])


def leading_places(hashes: np.ndarray) -> np.ndarray:
    """Places whose hash is the least of some ``PLACES`` neighbours."""
    least = sliding(hashes, PLACES, np.minimum, 2 ** 64 - 1)
    padded = np.concatenate([np.zeros(PLACES - 1, np.uint64), least, np.zeros(PLACES - 1, np.uint64)])
    return np.flatnonzero(sliding(padded, PLACES, np.maximum, 0) == hashes)


def suffixes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leading token, context and start of the suffixes to sort."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    ranges = RangeHashes(np.frombuffer(text, np.uint8))
    starts = np.arange(len(text) - TOKEN + 1)
    tokens = ranges.of(starts, starts + TOKEN)
    places = leading_places(tokens)
    before, after = np.maximum(places - PLACES + 1, 0), np.minimum(places + LENGTH, len(text))
    shape = ((places - before) * (LENGTH + 1) + after - places).astype(np.uint64)
    context = mixed(ranges.of(before, after) + shape)
    return tokens[places].view(np.int64), context.view(np.int64), places.astype(np.int32)


def strings_around(text: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes and the start of every 200-byte string that can lead at one of the places."""
    starts = np.unique((places[:, None] - np.arange(PLACES)).ravel())
    starts = starts[(starts >= 0) & (starts <= len(text) - LENGTH)]
    data = np.frombuffer(text, np.uint8)
    first, second = (RangeHashes(data, base).of(starts, starts + LENGTH).view(np.int64)
                     for base in BASES)
    return first, second, starts.astype(np.int32)


def with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], bool, bool]]:
    """Columns of sorted rows with one row more on each side; whether the range begins or ends there.

    The rows on the sides are those of the batches beside, or copies of the
    outermost rows at the two ends of the range.
    """
    held: dict[str, np.ndarray] | None = None
    begins = True
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if held is not None:
            new = {name: np.concatenate([held[name], column]) for name, column in new.items()}
        else:
            new = {name: np.concatenate([column[:1], column]) for name, column in new.items()}
        if len(next(iter(new.values()))) > 2:
            yield new, begins, False
            begins = False
        held = {name: column[-2:] for name, column in new.items()}
    if held is not None:
        yield {name: np.concatenate([column, column[-1:]]) for name, column in held.items()}, begins, True


def _sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated contexts as ranges to remove, and places that need a closer look (end 0)."""
    inherited = False  # whether the run of equal contexts at the start has another context before it
    for rows, begins, ends in with_next(batches):
        token, context = rows["token"], rows["context"]
        same_token, same = token[1:] == token[:-1], (token[1:] == token[:-1]) & (context[1:] == context[:-1])
        if begins:
            same_token[0], same[0] = True, False
        if ends:
            same_token[-1], same[-1] = True, False
        before, behind = same[:-1], same[1:]
        size = len(before)
        # Of each run, the first row knows what stands before it.
        first = np.maximum.accumulate(np.where(before, -1, np.arange(size)))
        other = np.where(first >= 0, same_token[:-1][first], inherited)
        look = ~behind & (other | same_token[1:])
        inherited = bool(other[-1])
        whole = before | behind
        place = rows["place"][1:-1]
        keys, start, end = rows["doc_key"][1:-1], np.maximum(place - PLACES + 1, 0), place + LENGTH
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys[whole], keys[look]])),
             pa.array(np.concatenate([start[whole], place[look]]).astype(np.int32)),
             pa.array(np.concatenate([end[whole], np.zeros(look.sum())]).astype(np.int32)),
             pa.array(np.concatenate([np.zeros(whole.sum(), np.int64), token[1:-1][look]]))], ["doc_key", "start", "end", "token"])


def _compared_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of the strings that two contexts of one token have in common, from contexts sorted by token."""
    def compare(rows: pd.DataFrame) -> pa.RecordBatch:
        texts = rows["context"].to_list()
        sizes = np.array([len(t) for t in texts])
        counts = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(rows)), counts)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
        data = np.frombuffer(b"".join(texts), np.uint8)
        first, second = (RangeHashes(data, base).of(at, at + LENGTH) for base in BASES)
        first = first ^ mixed(rows["token"].to_numpy().view(np.uint64))[row]
        keys, start = rows["doc_key"].to_numpy()[row], rows["start"].to_numpy()[row] + inside
        order = np.argsort(first)
        first, second, keys, start = first[order], second[order], keys[order], start[order]
        # Contexts of one document may hold the same string at the same place.
        same = (first[1:] == first[:-1]) & (second[1:] == second[:-1]) & ((keys[1:] != keys[:-1]) | (start[1:] != start[:-1]))
        found = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        out = pd.DataFrame({"row": row[order][found], "start": start[found]}).groupby("row")["start"].agg(["min", "max"])
        # All strings of a context hold its token, so that together they cover one range.
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["doc_key"].to_numpy()[out.index]), pa.array(out["min"].to_numpy(np.int32)),
             pa.array(out["max"].to_numpy(np.int32) + np.int32(LENGTH))], ["doc_key", "start", "end"])

    rest = None
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        tokens = rows["token"].to_numpy()
        edges, start = np.flatnonzero(np.diff(tokens)) + 1, 0
        # Whole tokens at a time, so many that their strings take some tens of MB.
        while len(edges) and edges[-1] > start:
            stop = int(edges[max(np.searchsorted(edges, start + TASK_CONTEXTS, "right") - 1, np.searchsorted(edges, start, "right"))])
            yield compare(rows.iloc[start:stop])
            start = stop
        rest = rows.iloc[start:]
    if rest is not None and len(rest):
        yield compare(rest)


def _sorted_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of strings equal to the one before or behind."""
    for rows, begins, ends in with_next(batches):
        same = (rows["first"][1:] == rows["first"][:-1]) & (rows["second"][1:] == rows["second"][:-1])
        same[0] &= not begins
        same[-1] &= not ends
        found = same[:-1] | same[1:]
        start = rows["start"][1:-1][found]
        yield pa.RecordBatch.from_arrays([pa.array(rows["doc_key"][1:-1][found]), pa.array(start), pa.array(start + LENGTH)],
                                         ["doc_key", "start", "end"])


def _documents(documents: DataFrame) -> DataFrame:
    """doc_id, a key of id and text, and the text's bytes, compressed for the way between tasks."""
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        compress = zstandard.ZstdCompressor(level=1).compress
        return texts.map(lambda text: compress((text or "").encode()))

    return documents.select(F.col("doc_id").cast("long"), document_key(documents), packed("text").alias("packed"))


def repeated_ranges(documents: DataFrame, token_contexts: int = TOKEN_CONTEXTS) -> DataFrame:
    """(doc_key, start, end) of byte ranges made of repeated 200-byte strings; they may overlap."""
    def suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("doc_key").to_pylist(), batch.column("text")):
                token, context, place = suffixes((text.as_py() or "").encode())
                if len(place):
                    yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(context), pa.array(np.full(len(place), key)), pa.array(place)],
                                                     ["token", "context", "doc_key", "place"])

    keyed = documents.select(document_key(documents), "text")
    found = stored(keyed.mapInArrow(suffix_rows, "token long, context long, doc_key long, place int")
                   .repartitionByRange("token", "context").sortWithinPartitions("token", "context")
                   .mapInArrow(_sorted_suffixes, "doc_key long, start int, end int, token long"), "repeated-contexts")

    def context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for key, packed, places in zip(batch.column("doc_key").to_pylist(), batch.column("packed"), batch.column("places").to_pylist()):
                text = expand(packed.as_py())
                for at in places:
                    start = max(0, at["start"] - PLACES + 1)
                    rows.append((at["token"], key, start, text[start:at["start"] + LENGTH]))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                             ["token", "doc_key", "start", "context"])

    def string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for key, packed, places in zip(batch.column("doc_key").to_pylist(), batch.column("packed"), batch.column("places").to_pylist()):
                first, second, start = strings_around(expand(packed.as_py()), np.array([at["start"] for at in places]))
                yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(np.full(len(start), key)), pa.array(start)],
                                                 ["first", "second", "doc_key", "start"])

    looks = found.filter("end = 0").select("doc_key", "start", "token")
    large = looks.groupBy("token").agg(F.count("*").alias("n")).filter(F.col("n") > token_contexts).select("token")
    large = stored(large, "frequent-tokens")

    def with_text(places: DataFrame) -> DataFrame:
        places = places.groupBy("doc_key").agg(F.collect_list(F.struct("start", "token")).alias("places"))
        return _documents(documents).join(places, "doc_key").select("doc_key", "packed", "places")

    ranges = [found.filter("end > 0").select("doc_key", "start", "end")]
    contexts = with_text(looks.join(large, "token", "left_anti")).mapInArrow(
        context_rows, "token long, doc_key long, start int, context binary")
    ranges.append(contexts.repartition("token").sortWithinPartitions("token")
                  .mapInArrow(_compared_contexts, "doc_key long, start int, end int"))
    if not large.isEmpty():
        strings = with_text(looks.join(large, "token")).mapInArrow(
            string_rows, "first long, second long, doc_key long, start int")
        ranges.append(strings.repartition("first", "second").sortWithinPartitions("first", "second")
                      .mapInArrow(_sorted_strings, "doc_key long, start int, end int"))
    return reduce(DataFrame.unionByName, ranges)


def merged(ranges: np.ndarray) -> list[tuple[int, int]]:
    """Ranges (start, end) joined where they touch or overlap."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    opens = np.flatnonzero(np.concatenate([[True], ranges[1:, 0] > reach[:-1]]))
    return list(zip(ranges[opens, 0].tolist(), reach[np.concatenate([opens[1:] - 1, [len(ranges) - 1]])].tolist()))


def _merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of one task merged by document, so that fewer move on."""
    for batch in batches:
        rows = batch.to_pandas().sort_values("doc_key", kind="stable")
        keys, ranges = rows["doc_key"].to_numpy(), rows[["start", "end"]].to_numpy()
        edges = np.flatnonzero(np.diff(keys)) + 1
        out = [(int(key[0]), a, b) for key, part in zip(np.split(keys, edges), np.split(ranges, edges)) if len(key) for a, b in merged(part)]
        columns = list(zip(*out)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                                         ["doc_key", "start", "end"])


def remove_repeated_strings(documents: DataFrame, token_contexts: int = TOKEN_CONTEXTS) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) of every document.

    ``removed`` is the byte ranges (start, end) that lie in a 200-byte string
    which also starts elsewhere, in another row or the same; ``kept`` is the
    other bytes.  Nothing is removed from texts below 200 bytes; a null text
    counts as empty.  All of a document that is repeated as a row is removed.
    """
    ranges = repeated_ranges(documents, token_contexts).mapInArrow(_merge_rows, "doc_key long, start int, end int")
    ranges = ranges.groupBy("doc_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, removed, kept = [], [], []
            for packed, found in zip(batch.column("packed"), batch.column("ranges").to_pylist()):
                text = expand(packed.as_py())
                spans = merged(np.array([(r["start"], r["end"]) for r in found])) if found else []
                spans = [(a, min(b, len(text))) for a, b in spans]
                edges = [0, *(x for span in spans for x in span), len(text)]
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return (_documents(documents).join(ranges, "doc_key", "left").select("doc_id", "packed", "ranges")
            .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of what is removed from each document as repeated, and a digest of what is left."""
    out = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return out.select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
