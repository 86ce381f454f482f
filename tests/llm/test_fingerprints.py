"""Document fingerprints against plain sets of shingles, on small rows made for these tests."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cinesift.llm import fingerprints as fp

ROWS = "doc_id long, text string, part string, edge int, at int"  # names that clash with those used inside


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 5, 5) for i, t in texts], ROWS).repartition(5)


def prose(rng, size):
    return " ".join("".join(rng.choice("abcdéFG") for _ in range(rng.randint(2, 7))) for _ in range(size))


def shingles(text):
    data = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()
    return {data[i:i + 12] for i in range(max(1, len(data) - 11))} if data else set()


def test_edited_texts_match_brute_force(spark):
    rng = random.Random(2)
    texts = [(3 * k - 40, prose(rng, rng.choice([1, 4, 30, 200, 900]))) for k in range(120)]
    texts += [(10**15, None), (2**60, ""), (2**60 + 1, texts[5][1]), (2**60 + 2, texts[5][1]), (-2**62, "é"), (5000, "x" * 100_000), (None, "no id")]
    expected, likes = Counter(), {}
    order = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0))
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        k = len(text) // 4
        edited = text[:len(text) - k] + after[:k]
        expected[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
        a = shingles(text)
        likes[doc_id] = [len(a & b) / min(len(a), len(b)) if a and b else float(a == b) for b in (shingles(edited), shingles(after))]
    out = fp.edited_fingerprints(rows_of(spark, texts)).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in out) == expected
    by_id = {r.doc_id: r for r in out}
    assert by_id[2**60 + 1].fingerprint == by_id[2**60 + 2].fingerprint != by_id[-1].fingerprint
    assert by_id[2**60 + 1].near_next == 1 and by_id[10**15].near_next == 1 and by_id[2**60].near_next == 0
    gaps = np.array([(r.near_edited - likes[r.doc_id][0], r.near_next - likes[r.doc_id][1]) for r in out])
    assert np.abs(gaps).mean() < 0.05 and np.abs(gaps).max() < 0.35


def test_repeated_ids_and_small_tables(spark):
    assert fp.edited_fingerprints(rows_of(spark, [])).count() == 0
    (only,) = fp.edited_fingerprints(rows_of(spark, [(4, "abcdefgh")])).collect()
    assert only.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and only.near_next == 1
    twice = fp.edited_fingerprints(rows_of(spark, [(4, "same text"), (4, "same text"), (5, "other text")])).collect()
    assert sorted(r.doc_id for r in twice) == [4, 4, 5]


def test_short_passages_are_found_in_long_texts(spark):
    rng = random.Random(3)
    book, other = prose(rng, 30_000), prose(rng, 30_000)
    note = book[50_000:62_000]
    frame = spark.createDataFrame([(note, book, other)], "note string, book string, other string")
    a, b, c = (fp.fingerprint(name) for name in frame.columns)
    found = frame.select(fp.likeness(a, b), fp.likeness(a, c), fp.likeness(fp.merged_fingerprint(b, c), c),
                         F.length(fp.fingerprint("book")) / F.length("book")).first()
    assert found[0] == 1 and found[1] < 0.1 and found[2] == 1 and found[3] < 0.2


def test_merged_sketches_are_those_of_both_texts():
    rng = np.random.default_rng(4)
    for sizes in ((3, 5), (40, 3), (900, 4000), (4000, 0), (20_000, 60)):
        a, b = (np.unique(rng.integers(0, fp.RANGE, n, dtype=np.uint64)) for n in sizes)
        assert (fp.merged(fp.kept(a), fp.kept(b)) == fp.kept(np.union1d(a, b))).all()
        assert (fp.unpacked(fp.packed(fp.kept(a))) == fp.kept(a)).all()
