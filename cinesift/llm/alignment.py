"""Align the tokens of two tokenizers on the same texts, and weigh the aligned pairs by the corpus.

A byte-level vocabulary (A) and a SentencePiece vocabulary (B) cut the same bytes
differently.  The documents of a batch are laid end to end, so that a byte's place
also tells its document, and pandas' merge_asof finds for every token start the
other side's token that covers it.  Both directions together are all overlaps;
overlaps with equal ends cut the text into groups, the smallest stretches that both
sides cut alike.  An A and a B token in one group are linked.

How many documents hold a pair linked is counted over the whole corpus.  The most
frequent pairs, up to a fixed number, go to all tasks as arrays; the many rare ones
are joined by key, where none of them can make a task large.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.common import read_table, stored
from cinesift.llm.piece_bpe import MARK, read_model

#: How byte-level vocabularies of this family cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text aligned together, so that a task's arrays stay small.
CHUNK_BYTES = 1_000_000
#: Groups with more links than this are reduced to distinct tokens before they are paired.
LARGE_GROUP = 1024
#: Links formed at once.
CHUNK_LINKS = 2_000_000
#: Pairs that all tasks hold at once, 17 bytes each; rarer ones are joined.
FREQUENT_PAIRS = 1_000_000


def byte_level_tokens(vocabulary: bytes) -> dict[bytes, int]:
    """The byte string of each id of a byte-level vocabulary file, special tokens left out.

    In such a file every byte is a printable character: itself where it is printable
    Latin-1, else the next free one from U+0100.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    bytes_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    source = json.loads(vocabulary)
    special = {t["content"] for t in source["added_tokens"]}
    ids = source["model"]["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in source["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    return {bytes(bytes_of[c] for c in token): i for token, i in ids.items() if token not in special}


class Vocabularies:
    """Both encoders, and the bytes and sizes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        tokens = byte_level_tokens(byte_level)
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.a_sizes[list(tokens.values())] = [len(t) for t in tokens]
        self.b_bytes = [self._piece(i) for i in range(self.b.vocab_size())]
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        size = max(len(self.a_sizes), len(self.b_sizes))
        #: Decimal ids with each mark that can follow them.
        self.shown = [f"{i}{mark}" for mark in ",|;" for i in range(size)]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()


@lru_cache(maxsize=1)
def vocabularies(byte_level: bytes, pieces: bytes) -> Vocabularies:
    return Vocabularies(byte_level, pieces)


@dataclass
class Side:
    """One tokenizer's tokens of all texts of a chunk, in order."""

    ids: np.ndarray
    counts: np.ndarray  # tokens of each text
    starts: np.ndarray
    ends: np.ndarray
    group: np.ndarray | None = None

    @classmethod
    def of(cls, encoded: list[Sequence[int]], sizes: np.ndarray) -> Side:
        ids = np.array([i for ids in encoded for i in ids], np.int64)
        ends = np.cumsum(sizes[ids])
        return cls(ids, np.array([len(ids) for ids in encoded], np.int64), ends - sizes[ids], ends)


def covering(tokens: Side, others: Side) -> np.ndarray:
    """For each token's start, the number of the other side's token that covers it."""
    left = pd.DataFrame({"byte": tokens.starts})
    right = pd.DataFrame({"byte": others.starts, "token": np.arange(len(others.ids))})
    return pd.merge_asof(left, right, on="byte")["token"].to_numpy(np.int64)


def aligned(texts: Sequence[str | None], vocab: Vocabularies) -> tuple[Side, Side]:
    """Both sides' tokens of the texts with their groups, numbered through the chunk.

    A text that is null or empty, or that one of the vocabularies can't give back, has no tokens.
    """
    encoded_a, encoded_b = [], []
    for text, b in zip(texts, vocab.b.encode([t or "" for t in texts], num_threads=1)):
        spaced = f" {text or ''}"
        a = vocab.a.encode_ordinary(spaced) if text else []
        data = spaced.encode()
        same = text and vocab.a.decode_bytes(a) == data and b"".join(map(vocab.b_bytes.__getitem__, b)) == data
        encoded_a.append(a if same else [])
        encoded_b.append(b if same else [])
    a, b = Side.of(encoded_a, vocab.a_sizes), Side.of(encoded_b, vocab.b_sizes)
    b_of_a, a_of_b = covering(a, b), covering(b, a)
    # The later-starting of two tokens with equal ends finds the other, so both directions give all cuts.
    with_a, with_b = a.ends == b.ends[b_of_a], b.ends == a.ends[a_of_b]
    for side, cut, matches in ((a, with_a.copy(), a_of_b[with_b]), (b, with_b.copy(), b_of_a[with_a])):
        cut[matches] = True
        side.group = np.cumsum(cut) - cut
    return a, b


def text_chunks(texts: Sequence[str | None]) -> Iterator[Sequence[str | None]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_BYTES:
            yield texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]


def _fewer(side: Side, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of a side's tokens, those of large groups once for each id; ordered by group."""
    many, width = large[side.group], 2**32
    keys, times = np.unique(side.group[many] * width + side.ids[many], return_counts=True)
    group = np.concatenate([side.group[~many], keys // width])
    order = np.argsort(group, kind="stable")
    return (group[order], np.concatenate([side.ids[~many], keys % width])[order],
            np.concatenate([np.ones(len(side.ids) - many.sum(), np.int64), times])[order])


def linked_pairs(a: Side, b: Side, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, pair (A id * ``width`` + B id) and number of links of every distinct pair of each text."""
    groups = int(a.group[-1]) + 1 if len(a.group) else 0
    links = np.bincount(a.group, minlength=groups) * np.bincount(b.group, minlength=groups)
    large = links > LARGE_GROUP
    text_of = np.zeros(groups, np.int64)
    text_of[a.group] = np.repeat(np.arange(len(a.counts)), a.counts)
    a_group, a_ids, a_times = _fewer(a, large)
    b_group, b_ids, b_times = _fewer(b, large)
    b_count = np.bincount(b_group, minlength=groups)
    b_first = np.cumsum(b_count) - b_count
    partners = b_count[a_group]
    until = np.cumsum(partners)
    span = 2**40
    parts, lo = [], 0
    while lo < len(a_ids):
        done = until[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(until, done + CHUNK_LINKS, "right")))
        n = partners[lo:hi]
        mine = np.repeat(np.arange(lo, hi), n)
        other = np.arange(len(mine)) - np.repeat(np.cumsum(n) - n, n) + b_first[a_group[mine]]
        key = text_of[a_group[mine]] * span + a_ids[mine] * width + b_ids[other]
        parts.append(_summed(key, a_times[mine] * b_times[other]))
        lo = hi
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    key, times = parts[0] if len(parts) == 1 else _summed(*map(np.concatenate, zip(*parts)))
    return key // span, key % span, times


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def group_digests(a: Side, b: Side, vocab: Vocabularies) -> list[str]:
    """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
    a_count, b_count = np.bincount(a.group), np.bincount(b.group)
    size = len(vocab.shown) // 3
    shown = np.empty(len(a.ids) + len(b.ids), np.int64)
    a_last, b_last = (np.diff(s.group, append=-1) != 0 for s in (a, b))
    shown[np.arange(len(a.ids)) + (np.cumsum(b_count) - b_count)[a.group]] = a.ids + size * a_last
    shown[np.arange(len(b.ids)) + np.cumsum(a_count)[b.group]] = b.ids + 2 * size * b_last
    parts = list(map(vocab.shown.__getitem__, shown.tolist()))
    digests, at = [], 0
    for n in (a.counts + b.counts).tolist():
        digests.append(hashlib.sha256("".join(parts[at:at + n])[:-1].encode()).hexdigest() if n else "")
        at += n
    return digests


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def token_groups(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """``documents`` with both tokenizers' ids and the number of the group that each token is in.

    Adds a_ids, a_groups, b_ids and b_groups (arrays; groups count from 0 in each text); columns
    that have these names are replaced.  Null and empty texts, and texts that one vocabulary
    can't give back byte by byte, have empty arrays.
    """
    spark = documents.sparkSession
    models = spark.sparkContext.broadcast((read_model(spark, byte_level_path), read_model(spark, piece_path)))
    new = ["a_ids", "a_groups", "b_ids", "b_groups"]

    @F.pandas_udf(", ".join(f"{name} array<int>" for name in new))
    def groups(texts: pd.Series) -> pd.DataFrame:
        vocab = vocabularies(*models.value)
        rows = []
        for chunk in text_chunks(texts.tolist()):
            sides = aligned(chunk, vocab)
            cuts = [np.cumsum(side.counts)[:-1] for side in sides]
            columns = [part for side, cut in zip(sides, cuts) for part in (np.split(side.ids, cut), np.split(side.group, cut))]
            rows += [(a, ga - ga[:1], b, gb - gb[:1]) if len(a) else (a, ga, b, gb) for a, ga, b, gb in zip(*columns)]
        return pd.DataFrame(rows, columns=new)

    found = documents.select(F.struct(*documents.columns).alias("row"), groups("text").alias("groups"))
    return found.select(*[F.col("row")[c].alias(c) for c in documents.columns if c not in new], "groups.*")


def alignment_digests(documents: DataFrame, byte_level_path: str, piece_path: str,
                      frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Each document's alignment in figures, with its pairs weighed by the whole corpus.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), one row for
    every row of ``documents``.  A pair's count is the number of rows whose text links it; n_best
    counts the links whose pair is the most frequent of its A id, ties included, and count_sum adds
    up the counts of all links.  Texts without tokens have zeros and an empty digest.
    ``frequent`` bounds the pairs that every task holds; the result doesn't depend on it.
    """
    spark = documents.sparkSession
    models = spark.sparkContext.broadcast((read_model(spark, byte_level_path), read_model(spark, piece_path)))
    width = sentencepiece.SentencePieceProcessor(model_proto=models.value[1]).vocab_size()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabularies(*models.value)
        for batch in batches:
            at = 0
            for texts in text_chunks(batch.column("text").to_pylist()):
                a, b = aligned(texts, vocab)
                text, pair, times = linked_pairs(a, b, width)
                groups = np.bincount(np.repeat(np.arange(len(texts)), a.counts), np.diff(a.group, prepend=-1) != 0, len(texts))
                pairs = np.bincount(text, minlength=len(texts))
                links = np.bincount(text, times, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(a.counts), pa.array(b.counts),
                     pa.array(groups.astype(np.int64)), pa.array(links.astype(np.int64)), pa.array(group_digests(a, b, vocab), pa.string()),
                     _lists(pairs, pair), _lists(pairs, times.astype(np.int32))],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                at += len(texts)

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>")
    found = stored(rows.withColumn("row", F.monotonically_increasing_id()), "alignment")
    return _weighed(found, stored(_pair_counts(found, width), "pair-counts"), frequent)


def _pair_counts(found: DataFrame, width: int) -> DataFrame:
    """(pair, held, best): in how many rows each pair is linked, and whether no other pair of its A id is in more."""
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held"))
    counts = stored(counts, "pairs")
    highest = counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("held").alias("highest"))
    return (counts.withColumn("a", F.expr(f"pair div {width}")).join(highest, "a")
            .select("pair", "held", (F.col("held") == F.col("highest")).alias("best")))


def _weighed(found: DataFrame, counts: DataFrame, frequent: int) -> DataFrame:
    spark = found.sparkSession
    # The least count, in steps of an eighth of its size, that at most ``frequent`` pairs reach.
    step = F.floor(8 * F.log2("held")).cast("int")
    least, reached = None, 0
    for value, n in sorted(map(tuple, counts.groupBy(step.alias("step")).count().collect()), reverse=True):
        reached += n
        if reached > frequent:
            break
        least = value
    common = step >= least if least is not None else F.lit(False)
    known = counts.where(common).orderBy("pair").toPandas()
    held = spark.sparkContext.broadcast((known["pair"].to_numpy(np.int64), known["held"].to_numpy(np.int64),
                                         known["best"].to_numpy(bool)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, heights, best = held.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            flat = pairs.flatten().to_numpy(zero_copy_only=False)
            ends = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
            at = np.minimum(np.searchsorted(keys, flat), max(len(keys) - 1, 0))
            hit = keys[at] == flat if len(keys) else np.zeros(len(flat), bool)
            n_best, count_sum, left = np.zeros((3, len(flat) + 1), np.int64)
            n_best[1:][hit] = times[hit] * best[at[hit]]
            count_sum[1:][hit] = times[hit] * heights[at[hit]]
            left[1:] = ~hit
            n_best, count_sum, left = (np.diff(np.cumsum(values)[ends]) for values in (n_best, count_sum, left))
            columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "row"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), pa.array(n_best), pa.array(count_sum), _lists(left, flat[~hit]),
                 _lists(left, times[~hit])], [*columns, "n_best", "count_sum", "pairs", "times"])

    fields = [f for f in found.schema.fields if f.name not in ("pairs", "times")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    weighed = stored(found.select(*[f.name for f in fields], "pairs", "times").mapInArrow(
        weigh, f"{schema}, n_best long, count_sum long, pairs array<long>, times array<long>"), "weighed")
    rare = (weighed.where(F.size("pairs") > 0).select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", "link.pairs", "link.times").join(counts.where(~common), F.col("pairs") == F.col("pair"))
            .groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"),
                                F.sum(F.col("times") * F.col("held")).alias("more_sum")))
    return weighed.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents aligned between the two vocabularies in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
