"""Toxicity scores from a learned lexicon, matched in spite of misspelling.

The lexicon is learned from labelled documents: whole words and word stems
that toxic documents use far more than others.  It is kept as a trie.  A word
is looked up by running the Levenshtein automaton of distance one over the
trie: the joint states are built when first met, so that a word costs one step
a letter however long the lexicon is.

Every match is read in its context window.  Between quotation marks it counts
as quoted, elsewhere as abuse, more so if others stand near it.  A logistic
model turns these counts into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm.common import read_table, tidy

#: Labelled rows that the lexicon and the weights are fitted on, at most.
TRAINING_ROWS = 20_000
#: Terms considered for the lexicon, at most; the most frequent in toxic rows.
CANDIDATE_TERMS = 50_000
THRESHOLD = 0.3
STEM_LETTERS = range(4, 11)
#: A word or stem shorter than this is only matched as it is spelled.
FUZZY_LETTERS = 6
CONTEXT_WORDS = 10
MEMO_ENTRIES = 300_000

TOKENS = re.compile(r"[^\W_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
NONE, EXACT, FUZZY, QUOTE = range(4)
END = "$"  # behind a whole word; a term without it is a stem


def terms_of(word: str) -> list[str]:
    return [word + END, *(word[:n] for n in STEM_LETTERS if n <= len(word))]


class LexiconAutomaton(dict):
    """Maps each word to NONE, EXACT or FUZZY, and a quotation mark to QUOTE."""

    def __init__(self, lexicon: Iterable[str]):
        super().__init__(dict.fromkeys(QUOTES, QUOTE))
        self.children: list[dict[str, int]] = [{}]
        self.whole: dict[int, int] = {}  # node of a term: its letters
        self.stem: dict[int, int] = {}
        for term in lexicon:
            node = 0
            letters = term.removesuffix(END)
            for c in letters:
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            (self.whole if term.endswith(END) else self.stem)[node] = len(letters)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def step(self, state: frozenset, c: str) -> frozenset:
        """State behind one more letter: (trie node, edits) pairs that are still possible."""
        out = set()
        for node, edits in state:
            below = self.children[node]
            if c in below:
                out.add((below[c], edits))
            if not edits and node:  # the first letter has to be right
                out.add((node, 1))
                for child in below.values():
                    out.add((child, 1))
                    if c in self.children[child]:
                        out.add((self.children[child][c], 1))
        return frozenset(out)

    def found(self, state: frozenset, terms: dict[int, int]) -> int:
        kinds = {edits for node, edits in state if node in terms and (not edits or terms[node] >= FUZZY_LETTERS)}
        return EXACT if 0 in kinds else FUZZY if kinds else NONE

    def __missing__(self, word: str) -> int:
        state, best = frozenset([(0, 0)]), NONE
        for c in word:
            known = self.steps.get((state, c))
            if known is None:
                if len(self.steps) >= MEMO_ENTRIES:
                    self.steps.clear()
                known = self.steps[state, c] = self.step(state, c)
            state = known
            if not state:
                break
            kind = self.found(state, self.stem) if self.stem else NONE
            if kind == EXACT:
                best = EXACT
                break
            best = best or kind
        else:
            whole = self.found(state, self.whole)
            if whole == NONE and any(self.whole.get(child, 0) >= FUZZY_LETTERS for node, edits in state if not edits
                                     for child in self.children[node].values()):
                whole = FUZZY  # the last letter is missing
            best = whole if whole == EXACT or not best else best
        if len(self) >= MEMO_ENTRIES:
            self.clear()
            self.update(dict.fromkeys(QUOTES, QUOTE))
        self[word] = best
        return best


def features(text: str | None, lexicon: LexiconAutomaton) -> list[float]:
    """Abuse as spelled, abuse misspelled, quoted terms and clustered terms of one whole text."""
    tokens = TOKENS.findall((text or "").lower())
    kinds = list(map(lexicon.__getitem__, tokens))
    counts = [0, 0, 0, 0]
    if EXACT in kinds or FUZZY in kinds:
        last = -CONTEXT_WORDS - 1
        for i, kind in enumerate(kinds):
            if kind in (EXACT, FUZZY):
                quoted = QUOTE in kinds[max(0, i - CONTEXT_WORDS):i] and QUOTE in kinds[i + 1:i + 1 + CONTEXT_WORDS]
                counts[2 if quoted else 0 if kind == EXACT else 1] += 1
                counts[3] += not quoted and i - last <= CONTEXT_WORDS
                last = i
    return [math.log1p(x) for x in counts]


def choose_lexicon(toxic: dict[str, int], clean: dict[str, int], share: float) -> list[str]:
    """Terms that can't be in toxic rows so often by chance, each as long as it is not rarer for it."""
    good = {}
    for term, a in toxic.items():
        n = a + clean.get(term, 0)
        rate = a / n
        if rate > max(0.7, 2 * share):
            gain = rate * math.log(rate / share) + ((1 - rate) * math.log((1 - rate) / (1 - share)) if rate < 1 else 0)
            if n * gain > math.log(20 * len(toxic)):
                good[term] = a
    longer = defaultdict(list)
    for term in good:
        longer[term[:-1]].append(term)
    chosen: set[str] = set()
    for term in sorted(good, key=len):
        if not any(term[:n] in chosen for n in range(1, len(term))):
            while more := [x for x in longer[term] if good[x] >= 0.9 * good[term]]:
                term = more[0]
            chosen.add(term)
    return sorted(chosen)


def fit_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model, the constant first, by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [penalty] * (len(w) - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += change
        if np.abs(change).max() < 1e-6:
            break
    return w


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


class ToxicityModel:
    """A lexicon and the weights of its counts."""

    def __init__(self, lexicon: Sequence[str], weights: np.ndarray):
        self.lexicon, self.weights = list(lexicon), np.asarray(weights, float)

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame) -> "ToxicityModel":
        """Learn from at most TRAINING_ROWS labelled rows outside the held-out part, drawn by a hash of the id.

        Rows with a null id or label are not used; an id with several labels
        takes the larger.  Without labels of both kinds every score is the
        share of toxic rows.
        """
        ids = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
               .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
        rows = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic").persist()
        sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
        toxic = {r["term"]: r["n"] for r in
                 rows.filter("toxic = 1").mapInArrow(tidy(_contexts), "term string, context long").distinct()
                 .groupBy("term").agg(F.count("*").alias("n")).filter("n >= 3")
                 .orderBy(F.desc("n"), "term").limit(CANDIDATE_TERMS).collect()}

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: dict[str, int] = defaultdict(int)
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    for term in {t for w in set(TOKENS.findall((text or "").lower())) for t in terms_of(w)} & toxic.keys():
                        counts[term] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

        clean = {r["term"]: r["n"] for r in rows.filter("toxic = 0").mapInArrow(tidy(counted), "term string, n long")
                 .groupBy("term").agg(F.sum("n").alias("n")).collect()}
        lexicon = choose_lexicon(toxic, clean, share)

        def counted_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = LexiconAutomaton(lexicon)
            for batch in batches:
                x = [features(t, automaton) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column("toxic")], ["x", "y"])

        found = rows.mapInArrow(tidy(counted_features), "x array<double>, y int").groupBy("x", "y").count().collect()
        rows.unpersist()
        times = [r["count"] for r in found]
        x = np.repeat(np.array([r["x"] for r in found]).reshape(-1, 4), times, axis=0)
        y = np.repeat(np.array([r["y"] for r in found], float), times)
        return cls(lexicon, fit_weights(x, y) if 0 < y.sum() < len(y) else np.array([math.log(share / (1 - share)), 0, 0, 0, 0]))

    def score(self, text: str) -> Column:
        """Score of a text column, from 0 to 1; a null text scores as an empty one."""
        lexicon, weights = self.lexicon, self.weights

        @F.pandas_udf("double")
        @tidy
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = LexiconAutomaton(lexicon)
            for texts in batches:
                x = np.array([features(t, automaton) for t in texts]).reshape(-1, 4)
                yield pd.Series(1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30))))

        return scores(text)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term of a text with a digest of the words beside one of its places.

    The digest is the smallest of the text, so that copies of one text add
    nothing to the number of different digests, and any other text one.
    """
    from zlib import crc32

    for batch in batches:
        pairs = set()
        for text in batch.column("text").to_pylist():
            least: dict[str, int] = {}
            words = ["", *TOKENS.findall((text or "").lower()), ""]
            for before, word, after in zip(words, words[1:], words[2:]):
                if word not in QUOTES:
                    context = crc32(f"{before} {after}".encode())
                    for term in terms_of(word):
                        least[term] = min(context, least.get(term, context))
            pairs.update(least.items())
        columns = list(zip(*pairs)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64())], ["term", "context"])


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted)."""
    score = ToxicityModel.fit(documents, labels).score("text")
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that score below THRESHOLD."""
    return documents.filter(ToxicityModel.fit(documents, labels).score("text") < THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels that are not held out."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
