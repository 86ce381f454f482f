"""Token alignment and importance resampling against brute-force versions, on small rows made for these tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from cinesift.llm import alignment, importance

ROWS = "doc_id long, text string, row string, score double, pairs int"  # names that clash with those used inside


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0.5, 1) for i, t in texts], ROWS).repartition(3)


@pytest.fixture(scope="module")
def corpus():
    """Invented texts with repeats, odd characters, control strings, runs of one character, and none at all."""
    rng = random.Random(4)
    alphabet = ["the ", "tion", "Ab", "c, ", "é", "日本", " ", "  ", "\n", "\t", "9", "12", "x_", "'s", "👍", "​", "ß ", "<0x0A>", "<|endoftext|>", "</s>"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 120))) for _ in range(120)]
    texts += [None, "", " ", "a", "a" * 5000, " " * 300, "▁ mark", "nul\0byte", "￾", texts[0], texts[0].upper(), "=" * 999 + "é" * 99]
    return [*enumerate(texts), (7, texts[7]), (None, texts[3])]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def plain_groups(text, byte_level, pieces):
    """Groups of one text, from sets of end offsets."""
    if not text:
        return []
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decode = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    a = byte_level.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(decode[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if not all(b"".join(t for _, t in side) == f" {text}".encode() for side in (a, b)):
        return []
    ends = [[sum(len(t) for _, t in side[:k + 1]) for k in range(len(side))] for side in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for (i, _), e in zip(side, of) if low < e <= high] for side, of in zip((a, b), ends))
            for low, high in zip([0, *cuts], cuts)]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_PAIRS, 40, 0])
def test_alignment_matches_brute_force(spark, corpus, folder, frequent):
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    byte_level = tokenizers.Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    groups = [plain_groups(text, byte_level, pieces) for _, text in corpus]
    links = [Counter((a, b) for x, y in one for a in x for b in y) for one in groups]
    held = Counter(pair for one in links for pair in one)
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    expected = Counter()
    for (doc_id, _), one, pairs in zip(corpus, groups, links):
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in one)
        expected[doc_id, sum(len(a) for a, _ in one), sum(len(b) for _, b in one), len(one), sum(pairs.values()),
                 sum(n for p, n in pairs.items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in pairs.items()),
                 hashlib.sha256(shown.encode()).hexdigest() if one else ""] += 1
    assert sum(not one for one in groups) >= 3
    out = alignment.alignment_digests(rows_of(spark, corpus), *paths, frequent=frequent)
    assert Counter(map(tuple, out.collect())) == expected


def test_groups_give_the_text_back(spark, corpus, folder):
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    out = alignment.token_groups(rows_of(spark, corpus), *paths)
    assert out.columns == ["doc_id", "text", "row", "score", "pairs", "a_ids", "a_groups", "b_ids", "b_groups"]
    byte_level = tokenizers.Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    for row in out.collect():
        found = [([i for i, g in zip(row.a_ids, row.a_groups) if g == k], [i for i, g in zip(row.b_ids, row.b_groups) if g == k])
                 for k in range(max(row.a_groups, default=-1) + 1)]
        assert found == plain_groups(row.text, byte_level, pieces)


def test_alignment_of_no_documents(spark, folder):
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    assert alignment.alignment_digests(rows_of(spark, []), *paths).count() == 0
    assert alignment.token_groups(rows_of(spark, []), *paths).count() == 0


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranks(corpus, target):
    """(doc_id, features, weight, score, rank) by counting every feature of every text."""
    def buckets(text):
        words = plain_words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([x for _, x in corpus], target))
    corpus_size, target_size = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in corpus:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (corpus_size + 10000) / ((s[b] + 1) * (target_size + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(plain_words(text)) >= 20))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = len(able) * 25 // 100
    return [(*r[:4], k + 1 if k < drawn else None) for k, r in enumerate(able)] + [(*r[:4], None) for r in rows if not r[4]]


@pytest.fixture(scope="module")
def prose():
    """Invented texts of a few words that repeat, some close to the target texts below."""
    rng = random.Random(9)
    words = ["river", "Stone", "gold9", "éclair", "日本", "a", "of", "x" * 70, "the"]
    texts = [rng.choice([" ", ", ", "-_"]).join(rng.choice(words[k % 5:]) for _ in range(rng.randint(0, 60))) for k in range(150)]
    return [*enumerate(texts), (500, None), (501, ""), (502, " .\n"), (503, texts[1]), (None, texts[2]), (9, texts[9])]


def test_draw_matches_brute_force(spark, prose):
    target = ["river stone of gold9", None, "", "the river the river x"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    expected = plain_ranks(prose, target)
    out = importance.resampling_ranks(rows_of(spark, prose), benchmark).collect()
    assert Counter(map(tuple, out)) == Counter(expected)
    drawn = importance.resample(rows_of(spark, prose), benchmark)
    assert drawn.columns == ["doc_id", "text", "row", "score", "pairs"]
    assert {r["doc_id"] for r in drawn.collect()} == {r[0] for r in expected if r[4]}  # 9 occurs twice


def test_draw_from_or_towards_nothing(spark, prose):
    none = spark.createDataFrame([], "text string")
    assert importance.resampling_ranks(rows_of(spark, []), none).count() == 0
    assert importance.resample(rows_of(spark, []), none).count() == 0
    assert Counter(map(tuple, importance.resampling_ranks(rows_of(spark, prose), none).collect())) == Counter(plain_ranks(prose, []))
