"""Corpus operators against brute-force versions on small rows made for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from cinesift.llm import (decontamination, line_dedup, near_dedup, piece_bpe, substring_dedup, toxicity)

SCHEMA = "doc_id long, text string, node string, score double"  # the last two clash with names used inside


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t in texts], SCHEMA).repartition(3)


def sentence(rng, size):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(size))


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: copies, edited copies, shared passages, short, empty and null ones, a repeated row."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    rows = [(1, base), (2, base), (3, base.replace(base.split()[60], "changed", 1)), (4, base.upper()), (5, None), (6, ""), (7, "one two"),
            (8, "one  two"), (9, "é" * 500), (9, "é" * 500), (None, base + " tail"), (None, "a b c"), (10, " \t\n")]
    rows += [(20 + k, f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 40)}") for k in range(6)]
    rows += [(40 + k, " ".join(w if rng.random() > 0.03 * k else "odd" for w in base.split())) for k in range(8)]
    return rows


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_match_brute_force(spark, corpus):
    sets = [shingle_set(text) for _, text in corpus]
    group = list(range(len(corpus)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = Counter()
    for i, (doc_id, _) in enumerate(corpus):
        ids = [d for (d, _), g in zip(corpus, group) if g == group[i] and d is not None]
        least = min(ids) if ids and sets[i] else doc_id
        expected[doc_id, len(sets[i]), least, doc_id == least] += 1
    assert Counter(map(tuple, near_dedup.near_duplicates(documents(spark, corpus)).collect())) == expected


def test_one_of_each_group_stays(spark, corpus):
    kept = near_dedup.keep_one_of_each(documents(spark, corpus))
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert kept.columns == ["doc_id", "text", "node", "score"]
    assert ids[9] == 1 and ids[5] == ids[6] == ids[10] == 1 and not ids[2] and not ids[4]


def test_copies_of_four_fifths_go(spark):
    rng, rows = random.Random(8), []
    for k, size in enumerate([60, 120, 200, 255, 280, 310, 330, 600] * 5):
        base, other = sentence(rng, size).split(), []
        for at in range(size):  # the end is changed word by word, down to a similarity just above 0.8
            fewer = base[:size - at] + [f"new{j}" for j in range(at)]
            a, b = shingle_set(" ".join(base)), shingle_set(" ".join(fewer))
            if 100 * len(a & b) < 80 * len(a | b):
                break
            other = fewer
        rows += [(2 * k, " ".join(base)), (2 * k + 1, " ".join(other))]
    kept = near_dedup.keep_one_of_each(documents(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, len(rows), 2))


def test_repeated_strings_match_brute_force(spark, corpus):
    texts = [(text or "").encode() for _, text in corpus]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for (doc_id, _), text in zip(corpus, texts):
        gone = {k for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for k in range(i, i + 200)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        expected[doc_id, len(text), hashlib.sha256(kept).hexdigest()] += 1
    for limit in (substring_dedup.TOKEN_CONTEXTS, 1):  # one task for each token, and all tasks
        out = substring_dedup.remove_repeated_strings(documents(spark, corpus), limit).collect()
        assert Counter((r["doc_id"], r["n_bytes"], hashlib.sha256(r["kept"]).hexdigest()) for r in out) == expected


def test_later_line_runs_go(spark, corpus):
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_runs(documents(spark, corpus)).collect()}
    texts = dict(corpus)
    assert out[20] == texts[20] and out[7] == "one two" and out[5] is None
    for doc_id in range(21, 26):
        lines = texts[doc_id].split("\n")
        assert out[doc_id] == f"{lines[0]}\n{lines[2]}"


def test_repeated_runs_go_up_to_their_last_line(spark):
    rng = random.Random(6)
    for sizes in ((60, 10), (10, 60), (30, 10, 30), (20, 20, 20, 5, 5), (5, 55, 3, 2)):
        passage = "\n".join(sentence(rng, n) for n in sizes)
        own = [sentence(rng, 30) for _ in range(4)]
        rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}\n{own[3]}"), (3, passage)]
        out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_runs(documents(spark, rows)).collect()}
        assert out == {1: rows[0][1], 2: f"{own[2]}\n{own[3]}"}


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(1)
    item = sentence(rng, 30)
    edited = item.split()
    edited[7], edited[20:21] = "other", []
    rows = [(1, f"{sentence(rng, 50)} {item} {sentence(rng, 9)}"), (2, f"{sentence(rng, 5)} {' '.join(edited)}"),
            (3, sentence(rng, 80)), (4, None), (None, item.upper()), (5, "")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, rows), benchmark)
    score = {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()}
    assert score.keys() == {(1, 7), (2, 7), (None, 7)} and score[1, 7] == 1 and 0.6 <= score[2, 7] < 1
    assert {r["doc_id"] for r in decontamination.remove_contaminated(documents(spark, rows), benchmark).collect()} == {3, 4, 5}


def test_heavily_edited_items_are_found_beside_verbatim_copies(spark):
    rng = random.Random(4)
    item = sentence(rng, 38)
    edited = " ".join("other" if k % 6 == 5 else w for k, w in enumerate(item.split()))
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    alone = [(1, f"{sentence(rng, 50)} {edited} {sentence(rng, 9)}"), (2, sentence(rng, 80))]
    for rows in (alone, alone + [(10 + k, f"{sentence(rng, 5)} {item}") for k in range(5)]):
        score = {r["doc_id"]: r["score"] for r in decontamination.find_contamination(documents(spark, rows), benchmark).collect()}
        assert score.keys() == {i for i, _ in rows} - {2} and 0.7 < score[1] < 0.8


def test_misspelled_terms_and_quotes():
    lexicon = toxicity.LexiconAutomaton(["horrible$", "scum$", "wretch"])
    assert [lexicon[w] for w in ("horrible", "horible", "horribel", "scun", "wretched", "wretsched", "fine", "horribl")] == [
        toxicity.EXACT, toxicity.FUZZY, toxicity.NONE, toxicity.NONE, toxicity.EXACT, toxicity.FUZZY, toxicity.NONE, toxicity.FUZZY]
    assert toxicity.features('they wrote "you horrible man" there', lexicon)[2] > 0
    assert toxicity.features("you horrible man", lexicon)[0] > 0 and toxicity.features(None, lexicon) == [0, 0, 0, 0]


def test_toxicity_of_held_out_rows(spark):
    # Invented insults and neutral words.
    rng = random.Random(3)
    rows = [(i, sentence(rng, 40) + (f" {rng.choice(['blorgfool', 'snarkweed'])} {sentence(rng, 5)}" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    out = toxicity.score_documents(documents(spark, [*rows, (900, None), (901, "")]), labels).collect()
    assert all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in out if r["held_out"] and r["doc_id"] < 900)
    assert len(out) == 402 and all(0 <= r["score"] <= 1 for r in out)


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), piece_bpe.PieceVocabulary(open(path, "rb").read())
    rng = random.Random(2)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "é", "漢", "😀", "▁", "0", "\x00", "<s>", "</s>", "tion", "̀", ",", "."]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        ids = library.encode(text)
        assert own.encode(text) == [1, *ids, 2] and own.decode(ids) == library.decode(ids)
        loose = [rng.randrange(500) for _ in range(9)]
        assert own.decode(loose) == library.decode(loose)
    long = "ab" * 50_000
    assert own.encode(long) == [1, *library.encode(long), 2]
    out = piece_bpe.encode_documents(documents(spark, [(1, "a b"), (2, None)]), path).collect()
    assert all(r["restored"] for r in out)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert near_dedup.near_duplicates(none).isEmpty() and line_dedup.remove_repeated_runs(none).isEmpty()
    assert substring_dedup.remove_repeated_strings(none).isEmpty() and toxicity.score_documents(none, labels).isEmpty()
    assert decontamination.find_contamination(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
