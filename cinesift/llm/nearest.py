"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are put into lists around centroids, and a query looks through the
lists whose centroids are nearest to it.  Inside a list all vectors are rotated
at random, so that each block of columns holds a fair share of a distance.  A
scan adds up squared distances block by block; after each it tests whether the
whole distance can still be among the best so far, and gives up candidates for
which that is very unlikely.  Those left at the end are scored on their
original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.llm.common import read_table, stored

NEIGHBOURS = 20
QUERY_STEP = 20
#: Vectors that the centroids are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Vectors that every query is compared with first, for a bar that its neighbours have to pass.
BAR_ROWS = 4096
#: Lists for n vectors: the square root of n times this, rounded.
LISTS_FACTOR = 0.12
#: Share of the lists that each query looks through.  Clustered vectors need
#: few; vectors spread evenly in all directions need most for a recall of 0.9.
PROBED = 0.8
COLUMN_BLOCK = 16
#: Slack of the test on partial distances, in units of 1 / sqrt(columns seen).
SLACK = 2.1
#: Vectors of one list that a task compares at a time.
CHUNK = 4096


def fit_centroids(vectors: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Centres of ``count`` groups of vectors by Lloyd's method."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([assign(part, centres, 1)[:, 0] for part in np.array_split(vectors, -(-len(vectors) // 2000))])
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def assign(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest centres of each vector."""
    distance = (centres ** 2).sum(1) - 2 * vectors @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count]


def rotation(size: int, seed: int = 7) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def scan(query: np.ndarray, turned: np.ndarray, bar: float, vectors: np.ndarray, turned_vectors: np.ndarray,
         norms: np.ndarray, ids: np.ndarray, own: int, count: int) -> list[tuple[float, int]]:
    """The best (score, id) of one query among the vectors of a chunk, best first, from a score of ``bar``."""
    size = len(query)
    alive, partial = np.arange(len(ids)), np.zeros(len(ids))
    if bar > -math.inf:
        # A score above s is a squared distance below |query|^2 + |vector|^2 - 2 s.
        limit = float(query @ query) + norms - 2 * bar
        for start in range(0, size, COLUMN_BLOCK):
            stop = min(size, start + COLUMN_BLOCK)
            partial += ((turned_vectors[alive, start:stop] - turned[start:stop]) ** 2).sum(1)
            slack = (1 + SLACK / math.sqrt(stop)) ** 2 if stop < size else 1
            stays = partial * (size / stop) <= (limit[alive] + 1e-9 * (1 + norms[alive])) * slack
            alive, partial = alive[stays], partial[stays]
    alive = alive[ids[alive] != own]
    scores = (vectors[alive] * query).sum(1)
    order = np.lexsort((ids[alive], -scores))[:count]
    return list(zip(scores[order].tolist(), ids[alive][order].tolist()))


def usable(vector: str) -> Column:
    """Whether a vector has components, all finite and not all 0."""
    return F.coalesce(F.expr(f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                             f" and exists({vector}, x -> x <> 0)"), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS,
                       probed: float = PROBED) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    ``vectors`` and ``queries`` have vec_id and embedding, all of one length.
    Returns (query_id, rank, vec_id, score), ties by the smaller vec_id.  A
    vector never finds its own id.  Vectors that are null or zero, or hold
    null or non-finite components, take no part; rows that repeat an id and
    its vector count once.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    clean = lambda df: (df.filter(F.col("vec_id").isNotNull() & usable("embedding"))
                        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).distinct())
    rows = stored(clean(vectors), "vectors")
    total = rows.count()
    if not total:
        return spark.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    lists = max(1, round(LISTS_FACTOR * math.sqrt(total)))
    centres = spark.sparkContext.broadcast(fit_centroids(np.stack(sample["embedding"]), lists))
    sampled = spark.sparkContext.broadcast((sample["vec_id"].to_numpy()[:BAR_ROWS], np.stack(sample["embedding"][:BAR_ROWS])))
    probes = max(1, math.ceil(probed * len(centres.value)))

    def listed(number: int):
        @F.pandas_udf("array<int>")
        def lists_of(embeddings: pd.Series) -> pd.Series:
            return pd.Series(list(assign(np.stack(embeddings), centres.value, number).astype(np.int32)))
        return lists_of("embedding")

    def first_look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query's best among the sampled vectors."""
        ids, matrix = sampled.value
        for queries in batches:
            near = []
            for query_id, query in zip(queries["vec_id"], queries["embedding"]):
                scores = np.where(ids == query_id, -math.inf, (matrix * query).sum(1))
                order = np.lexsort((ids, -scores))[:count]
                near.append([(int(ids[k]), float(scores[k])) for k in order if scores[k] > -math.inf])
            yield queries.assign(near=near)

    looked = stored(clean(queries).mapInPandas(
        first_look, "vec_id long, embedding array<double>, near array<struct<vec_id:long,score:double>>"), "vector-queries")
    bar = F.when(F.size("near") == count, F.element_at("near", -1)["score"]).otherwise(F.lit(-math.inf))
    placed = rows.withColumn("list", listed(1)[0])
    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    placed = placed.join(F.broadcast(sizes), "list").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
    asked = (looked.withColumn("bar", bar).withColumn("list", F.explode(listed(probes))).join(F.broadcast(sizes), "list")
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            ids, matrix = right["vec_id"].to_numpy(), np.stack(right["embedding"])
            turn = rotation(matrix.shape[1])
            turned, norms = matrix @ turn, (matrix ** 2).sum(1)
            for query_id, query, bar in zip(left["vec_id"], left["embedding"], left["bar"]):
                out += [(query_id, i, s) for s, i in scan(query, query @ turn, bar, matrix, turned, norms, ids, query_id, count)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = (asked.select("vec_id", "embedding", "bar", "list", "chunk").groupBy("list", "chunk")
             .cogroup(placed.select("vec_id", "embedding", "list", "chunk").groupBy("list", "chunk"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    seen = looked.select(F.col("vec_id").alias("query_id"), F.explode("near").alias("near")).select("query_id", "near.*")
    found = found.unionByName(seen).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth embedding."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(rows, rows.filter(F.col("vec_id") % QUERY_STEP == 0))
