"""Second-order gradient boosting of regression trees, with penalties on leaf values.

Spark's own boosting has no leaf penalties and never shrinks its first tree.
Here the model starts from the mean label, and each round adds a tree that is
grown level by level: each task sums the gradients of its rows by node, feature and
bin, Spark adds these sums up, and the best split of each node follows from these sums, whose number
depends on depth, features and bins, never on the rows.  For squared errors the
second derivative is 1, so that a sum of it is a count of rows.

A leaf with gradient sum G over n rows has the value ``soft(G, l1) / (n + l2)``,
``soft`` moving G towards zero by the L1 penalty.  Part of the rows is held back
to choose the number of rounds: training ends when they have not been
predicted better for ``patience`` rounds, and later trees are dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.draws import drawn_number, uniform

#: Rounds after which kept gradients are brought up to date, and rows that one task sums up.
ROUNDS_APPLIED, PARTITION_ROWS = 20, 50_000


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 200
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    l1: float = 0.0
    l2: float = 0.0
    rows_to_split: int = 2
    rows_per_leaf: int = 1
    bins: int = 64
    held_back: float = 0.2
    patience: int = 5
    seed: int = 42


def _vector(features: Sequence[str]) -> Column:
    return F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])


def _reached(tree: dict, right: Callable[[np.ndarray, np.ndarray], np.ndarray], rows: int, levels: int) -> np.ndarray:
    """The node that each row reaches after some levels; the children of node i are 2i + 1 and 2i + 2.

    ``right`` tells for a split feature and a node of each row whether the row goes to the right.
    """
    feature, node = np.asarray(tree["feature"]), np.zeros(rows, np.int64)
    for _ in range(levels):
        split = feature[node]
        node = np.where(split < 0, node, 2 * node + 1 + right(split, node))
    return node


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(-1, width)


def _prediction(trees: list[dict], features: int, base: float, depth: int) -> Callable[[Column], Column]:
    """A column function from feature vectors to predictions; NaN is larger than any threshold."""
    def run(x: pa.Array) -> pa.Array:
        values, total, at = _matrix(x, features), np.full(len(x), base), np.arange(len(x))
        for tree in trees:
            above = np.asarray(tree["above"])
            node = _reached(tree, lambda split, node: ~(values[at, split] <= above[node]), len(x), depth)
            total += np.asarray(tree["value"])[node]
        return pa.array(total)

    return F.arrow_udf(run, "double")


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model; ``trees`` hold split feature (-1 in a leaf), threshold and value of each node."""

    features: Sequence[str]
    base: float
    depth: int
    trees: list[dict] = field(default_factory=list)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``features``, nulls being 0, and ``prediction``."""
        rows = rows.withColumn("features", _vector(self.features))
        return rows.withColumn("prediction", _prediction(self.trees, len(self.features), float(self.base), self.depth)(F.col("features")))

    def save(self, spark: SparkSession, path: str) -> None:
        text = json.dumps({"features": list(self.features), "base": self.base, "depth": self.depth, "trees": self.trees})
        spark.createDataFrame([(text,)], "model string").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        return BoostedTrees(**json.loads(spark.read.parquet(path).first()["model"]))


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts lie below a value."""
    return F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < value))


def _strength(gradient: np.ndarray, rows: np.ndarray, s: BoostingSettings) -> np.ndarray:
    """How much a leaf with these sums lowers the penalised squared error."""
    return np.maximum(np.abs(gradient) - s.l1, 0) ** 2 / np.maximum(rows + s.l2, 1e-9)


def _best_split(gradient: np.ndarray, rows: np.ndarray, s: BoostingSettings) -> tuple[int, int] | None:
    """(feature, last bin of the left side) from sums by feature and bin, or None if no split helps."""
    left_g, left_n = gradient.cumsum(1)[:, :-1], rows.cumsum(1)[:, :-1]
    all_g, all_n = gradient.sum(1, keepdims=True), rows.sum(1, keepdims=True)
    gain = _strength(left_g, left_n, s) + _strength(all_g - left_g, all_n - left_n, s) - _strength(all_g, all_n, s)
    gain[(left_n < s.rows_per_leaf) | (all_n - left_n < s.rows_per_leaf) | (all_n < s.rows_to_split)] = 0
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (int(best[0]), int(best[1])) if gain[best] > 1e-9 else None


def _block(rows: Iterable[Row]) -> Iterator[tuple]:
    """Keys, bins, gradients and held-back marks of a partition's rows."""
    if rows := list(rows):
        keys, bins, held, gradient = zip(*rows)
        yield keys, np.array(bins, np.int16), np.array(gradient), np.array(held)


def _without(block: tuple, trees: list[dict], depth: int) -> tuple:
    """The block with some trees' values taken from its gradients."""
    keys, bins, gradient, held = block
    at = np.arange(len(bins))
    for tree in trees:
        last = np.asarray(tree["last"])
        gradient = gradient - np.asarray(tree["value"])[_reached(tree, lambda split, node: bins[at, split] > last[node], len(bins), depth)]
    return keys, bins, gradient, held


def _drawn(block: tuple, turn: int, s: BoostingSettings) -> tuple:
    """Bins and gradients of the rows drawn for a round; squared errors and number of the held-back rows."""
    keys, bins, gradient, held = block
    taken = ~held & np.array([drawn_number(s.seed, f"round-{turn}", key) < s.row_share for key in keys])
    return bins[taken], gradient[taken], (gradient[held] ** 2).sum(), held.sum()


def _sums(block: tuple, tree: dict, level: int, s: BoostingSettings) -> np.ndarray:
    """Sums of gradients and numbers of rows by feature, node of a level and bin; then the held-back rows' figures."""
    bins, gradient, errors, held_rows = block
    at, last, size = np.arange(len(bins)), np.asarray(tree["last"]), 2 ** level * s.bins
    node = _reached(tree, lambda split, node: bins[at, split] > last[node], len(bins), level) - 2 ** level + 1
    open_rows = node >= 0
    places = (node * s.bins)[open_rows, None] + bins[open_rows]
    return np.concatenate([*(np.bincount(place, gradient[open_rows], size) for place in places.T),
                           *(np.bincount(place, minlength=size) for place in places.T), [errors, held_rows]])


def _grow(blocks: RDD, edges: list[list[float]], chosen: np.ndarray, s: BoostingSettings) -> tuple[dict, float | None]:
    """One tree on a round's drawn rows, splitting on the chosen features, and the held-back rows' mean squared error."""
    size = 2 ** (s.depth + 1) - 1
    feature, above, last, value = [-1] * size, [0.0] * size, [0] * size, [0.0] * size
    tree = {"feature": feature, "above": above, "last": last, "value": value}
    open_nodes, error = {0}, None

    def leaf(total: float, count: float) -> float:
        return float(s.learning_rate * np.sign(total) * max(abs(total) - s.l1, 0) / max(count + s.l2, 1e-9))

    for level in range(s.depth):
        sums = blocks.map(partial(_sums, tree=tree, level=level, s=s)).treeReduce(np.add)
        if level == 0 and sums[-1]:
            error = float(sums[-2] / sums[-1])
        by_node = sums[:-2].reshape(2, len(edges), 2 ** level, s.bins)
        for node in sorted(n for n in open_nodes if n >= 2 ** level - 1):
            g, n = by_node[:, :, node - 2 ** level + 1]
            if not n.any():
                continue
            total, count = g[0].sum(), n[0].sum()
            value[node] = leaf(total, count)
            if split := _best_split(g[chosen], n[chosen], s):
                feature[node], last[node] = int(chosen[split[0]]), split[1]
                above[node] = edges[feature[node]][split[1]]
                left = g[feature[node], :split[1] + 1].sum(), n[feature[node], :split[1] + 1].sum()
                value[2 * node + 1], value[2 * node + 2] = leaf(*left), leaf(total - left[0], count - left[1])
                open_nodes |= {2 * node + 1, 2 * node + 2}
        if not any(n >= 2 ** (level + 1) - 1 for n in open_nodes):
            break
    return tree, error


def fit_boosted_trees(train: DataFrame, key: str, features: Sequence[str], label: str, settings: BoostingSettings,
                      stored: Callable[[DataFrame], DataFrame]) -> BoostedTrees:
    """Fit on all rows of ``train`` whose label is not null; null features count as 0.

    ``key`` identifies a row in the seeded draws of rows to hold back and to
    sample, which don't depend on partitions.  ``stored`` writes a table and reads it
    back.  It keeps the binned rows, once for the whole fit; each round works out its gradients from
    the trees so far.  An empty table gives a model that predicts 0.
    """
    s = settings
    rows = train.filter(F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label"),
        _vector(features).alias("x"))
    held = uniform(s.seed, "held-back", "key") < s.held_back
    cuts = [F.percentile_approx(F.col("x")[i], [k / s.bins for k in range(1, s.bins)], 10_000) for i in range(len(features))]
    first = rows.agg(F.avg(F.when(~held, F.col("label"))), F.avg("label"), F.count("*"), *cuts).first()
    base = next((v for v in first[:2] if v is not None), 0.0)
    if first[1] is None:
        return BoostedTrees(list(features), base, s.depth)
    edges = [sorted({cut for cut in c if cut == cut}) for c in first[3:]]
    bins = F.array(*[_bin(F.col("x")[i], cuts) for i, cuts in enumerate(edges)])
    state = stored(rows.repartition(-(-first[2] // PARTITION_ROWS), "key").select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"), bins.alias("bins"), held.alias("held"),
        (F.col("label") - base).alias("gradient")))
    blocks = state.rdd.mapPartitions(_block).persist(StorageLevel.MEMORY_AND_DISK)
    kept_blocks, applied = [blocks], 0
    rng, trees, best, kept = np.random.default_rng(s.seed), [], None, 0
    for turn in range(s.rounds + 1):
        if turn - applied == ROUNDS_APPLIED:
            blocks = blocks.map(partial(_without, trees=trees[applied:], depth=s.depth)).persist(StorageLevel.MEMORY_AND_DISK)
            kept_blocks, applied = [*kept_blocks, blocks], turn
        chosen = np.sort(rng.choice(len(features), max(1, round(s.feature_share * len(features))), replace=False))
        since = trees[applied:]
        drawn = blocks.map(lambda b, since=since, turn=turn: _drawn(_without(b, since, s.depth), turn, s)).persist(StorageLevel.MEMORY_AND_DISK)
        tree, error = _grow(drawn, edges, chosen, s)
        drawn.unpersist()
        if turn == 0 or error is None or error < best:
            best, kept = error, turn
        elif turn - kept >= s.patience:
            break
        trees.append(tree)
    for b in kept_blocks:
        b.unpersist()
    return BoostedTrees(list(features), base, s.depth, [{k: t[k] for k in ("feature", "above", "value")} for t in trees[:kept]])
