"""Exact encoding and decoding with merge-type SentencePiece vocabularies.

Merging pairs in order of score is replaced by a left-to-right search with the
same result.  At each position it takes the longest vocabulary piece found by
an Aho-Corasick automaton, provided that the piece and the one before it are
what merging their joint text gives.  If no piece fits, the last one is taken
back and a shorter one tried; a bitfield keeps the positions that led nowhere.

Pieces hold a word mark (a space) only at their start or hold nothing else, so
words are encoded on their own, and frequent words only once for each task.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from cinesift.llm.common import read_table, tidy

MARK = "▁"
#: Entries that a task keeps of words, and of pairs of pieces, before it starts anew.
MEMO_ENTRIES = 400_000
#: Bytes of ids after which a task hands on what it has encoded.
PART_BYTES = 4_000_000


class PieceVocabulary:
    """A merge-type vocabulary with byte pieces for text outside of it."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.vocab_size()
        self.pieces = [source.id_to_piece(i) for i in range(size)]
        self.silent = {i for i in range(size) if source.is_control(i)}
        self.unknown, self.begin, self.end = source.unk_id(), source.bos_id(), source.eos_id()
        self.bytes = {i: int(self.pieces[i][3:-1], 16) for i in range(size) if source.is_byte(i)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        special = self.silent | self.bytes.keys() | {self.unknown}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.scores = {p: source.get_score(i) for p, i in self.ids.items()}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("a piece holds a word mark behind other text, so words can't be encoded apart")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # Where no piece goes on, words can be cut: around line ends and tabs, and
        # between a letter and punctuation.
        alone = "".join(c for c in "\n\t" if not any(c in p for p in self.ids))
        joined = {p[i + 1] for p in self.ids for i in range(len(p) - 1) if p[i].isalpha()}
        stops = "".join(re.escape(c) for c in ",.;:!?'\"" if c not in joined)
        patterns = [f"{MARK}*[^\\W\\d_]+(?=[{stops}])"] if stops else []
        patterns += [f"[{alone}]"] if alone else []
        self.words = re.compile("|".join([*patterns, f"{MARK}*[^{MARK}{alone}]+", f"{MARK}+"]))
        self.marked = {i for p, i in self.ids.items() if p.startswith(MARK)}
        # What each id gives on its own; None for bytes that need their neighbours.
        self.plain = [None if self.bytes.get(i, 0) > 127 else chr(self.bytes[i]) if i in self.bytes
                      else "" if i in self.silent else " ⁇ " if i == self.unknown else p.replace(MARK, " ")
                      for i, p in enumerate(self.pieces)]
        self._start, self._stop = (array("I", [i]).tobytes() for i in (self.begin, self.end))
        self._pairs: dict[tuple[str, str], bool] = {}
        self._words: dict[str, tuple[int, bytes]] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                       default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives these two."""
        key = (left, right)
        if (known := self._pairs.get(key)) is None:
            if len(self._pairs) >= MEMO_ENTRIES:
                self._pairs.clear()
            known = self._pairs[key] = self.merged(left + right) == [left, right]
        return known

    def split(self, text: str) -> list[str]:
        """Pieces of a word of any length; a character outside the vocabulary stands alone."""
        longest = [1] * len(text)
        for last, length in self.automaton.iter(text):
            longest[last + 1 - length] = length  # later matches from one start are longer
        known, pairs, size = self.ids, self._pairs, len(text)
        failed = bytearray(size + 1)
        pieces: list[str] = []
        at, before, length = 0, None, longest[0]
        while True:
            while length:
                piece = text[at:at + length]
                if (length == 1 or piece in known) and not failed[at + length] and (
                        before is None or pairs.get((before, piece)) or self.compatible(before, piece)):
                    break
                length -= 1
            if length:
                pieces.append(piece)
                at += length
                if at == size:
                    return pieces
                before, length = piece, longest[at]
            elif pieces:
                failed[at] = 1
                length = len(pieces.pop())
                at -= length
                length -= 1
                before = pieces[-1] if pieces else None
            else:
                raise ValueError(f"no sequence of pieces gives {text[:80]!r}")

    def word_ids(self, word: str) -> list[int]:
        out = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            out += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return out

    def packed(self, text: str) -> bytes:
        """All ids of a text with its begin and end, as little-endian 32-bit integers."""
        memo = self._words
        words = self.words.findall(MARK + text.replace(" ", MARK)) if text else []
        parts = list(map(memo.get, words))
        if None in parts:
            for i, part in enumerate(parts):
                if part is None and (part := memo.get(words[i])) is None:
                    part = array("I", self.word_ids(words[i])).tobytes()
                    if len(words[i]) <= 64:
                        if len(memo) >= MEMO_ENTRIES:
                            memo.clear()
                        memo[words[i]] = part
                parts[i] = part
        return b"".join([self._start, *parts, self._stop])

    def encode(self, text: str) -> list[int]:
        return array("I", self.packed(text)).tolist()

    def decode(self, ids: Sequence[int]) -> str:
        """Text of any ids; each byte that is not part of valid UTF-8 gives a replacement character."""
        plain = self.plain
        try:
            text = "".join(map(plain.__getitem__, ids))
        except TypeError:
            text = "".join(_utf8(bytes(self.bytes[i] for i in run)) if in_bytes else "".join(plain[i] for i in run)
                           for in_bytes, run in groupby(ids, self.bytes.__contains__))
        first = next((i for i in ids if i not in self.silent), self.unknown)
        return text[1:] if first in self.marked else text


def _utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        out, at = [], 0
        while at < len(data):
            for size in (1, 2, 3, 4):
                try:
                    out.append(data[at:at + size].decode())
                    break
                except UnicodeDecodeError:
                    continue
            else:
                size = 1
                out.append("�")
            at += size
        return "".join(out)


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file (some hundred KB), from any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``documents`` with the ids of each whole text, and whether they decode to it.

    Adds ``ids``, begin and end included, and ``restored``; a column that has
    one of these names is replaced.  A null text is encoded as empty.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(read_model(spark, model_path))
    kept = [c for c in documents.columns if c not in ("ids", "restored")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model.value)
        for batch in batches:
            first, packed, restored, size = 0, [], [], 0
            for i, value in enumerate(batch.column("text to encode"), 1):
                text = value.as_py() or ""
                packed.append(vocab.packed(text))
                restored.append(vocab.decode(array("I", packed[-1])) == text)
                size += len(packed[-1])
                if size >= PART_BYTES or i == batch.num_rows:
                    ends = np.cumsum([0, *map(len, packed)]) // 4
                    ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                    columns = [batch.column(c).slice(first, len(packed)) for c in kept]
                    yield pa.RecordBatch.from_arrays([*columns, ids, pa.array(restored)], [*kept, "ids", "restored"])
                    first, packed, restored, size = i, [], [], 0

    rows = documents.select(*kept, F.col("text").alias("text to encode"))
    fields = [*[f for f in documents.schema.fields if f.name in kept],
              StructField("ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]
    return rows.mapInArrow(tidy(encode), StructType(fields))


def token_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text they decode to.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256), one row for every
    row of ``documents``; null texts count as empty.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(read_model(spark, model_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = vocab.packed(text.as_py() or "")
                decoded = vocab.decode(array("I", ids))
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(tidy(digests), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of all documents with the vocabulary in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(read_table(spark, data_dir, "documents"), path)
