"""Fitting the biased factor model ``mu + b_u + b_i + p_u . q_i`` on every rating.

The loss is the squared error plus ``penalty`` times the squared length of the
biases and factors of each rating.  With a hundred factors and a small penalty the
exact minimum would memorise the ratings, so the fit goes towards it in few steps:
``step`` is the length of a gradient step, taken implicitly, which keeps it stable for
users and movies with many ratings as well.

There are far more users than movies, and a user's vector takes more room than the user's
ratings.  So ratings are dealt into blocks of users once and stay there, and only
movies' vectors travel.  In each sweep a block gets those of its movies, solves its
users, and returns one sum for each movie: the slope of the loss.  A movie's step follows
from its total slope and the curvature that all movies share.  Users' vectors follow from
the movies' and are written once, at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

#: Ratings of one block of users.
BLOCK_RATINGS = 3_000_000
#: Movies that one task moves together.
BLOCK_MOVIES = 8192
#: Numbers of a batch of systems solved together.
BATCH_CELLS = 10_000_000
VECTOR = "movieId long, vector binary"
SLOPES = "movieId long, slope binary, n long"
FITTED = "feed string, id long, bias float, factors array<float>"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a column of packed vectors, without a copy of each."""
    parts = [np.frombuffer(c.buffers()[2], np.float32)[c.offset * width:(c.offset + len(c)) * width] for c in column.chunks if len(c)]
    return (np.concatenate(parts) if len(parts) != 1 else parts[0]).reshape(-1, width)


def _packed(vectors: np.ndarray) -> pa.Array:
    numbers = np.ascontiguousarray(vectors, np.float32)
    offsets = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1] * 4
    return pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])


def solve_rows(before: np.ndarray, given: np.ndarray, rest: np.ndarray, penalty: float, step: float, n: int) -> np.ndarray:
    """New vectors of rows with ``n`` ratings each.

    ``given`` holds the other side's vectors of each rating, ``rest`` what the model has to explain
    of it.  The smaller of the two equal systems is solved, by ratings or by factors.
    """
    damping = 1 / step + penalty * n
    start = before / (step * damping)
    missing = rest[..., None] - given @ start[..., None]
    turned = given.transpose(0, 2, 1)
    if n <= given.shape[2]:
        change = turned @ np.linalg.solve(given @ turned + damping * np.eye(n), missing)
    else:
        change = np.linalg.solve(turned @ given + damping * np.eye(given.shape[2]), turned @ missing)
    return start + change[..., 0]


class _Block:
    """The users of a block with their ratings, and the vectors of the movies they rated."""

    def __init__(self, users: pa.Table, movies: pa.Table, width: int):
        users = users.combine_chunks()
        ids = movies["movieId"].to_numpy()
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], _matrix(movies["vector"], width)[order]
        rated = users["movies"].combine_chunks()
        self.at = np.searchsorted(self.ids, rated.flatten().to_numpy())
        self.y = users["y"].combine_chunks().flatten().to_numpy()
        self.counts = rated.value_lengths().to_numpy()
        self.first = np.cumsum(self.counts) - self.counts

    def solved(self, penalty: float, step: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Users with equally many ratings, their new vectors, and the movies and errors of their ratings."""
        for n in np.unique(self.counts):
            rows = np.flatnonzero(self.counts == n)
            for some in np.array_split(rows, 1 + len(rows) * int(n) * self.vectors.shape[1] // BATCH_CELLS):
                places = self.first[some][:, None] + np.arange(n)
                given = self.vectors[self.at[places]].astype(float)
                # The last number of a vector is its bias: the movie's is known, the user's is a factor of 1.
                rest = self.y[places] - given[..., -1]
                given[..., -1] = 1
                new = solve_rows(np.zeros((len(some), given.shape[2])), given, rest, penalty, step, int(n))
                yield some, new, self.at[places], rest - (given @ new[..., None])[..., 0]


def _slopes(width: int, penalty: float, step: float):
    """Each movie's sum of error times user vector, and in a row without movie the sum of the vectors' squares."""
    def run(users: pa.Table, movies: pa.Table) -> pa.Table:
        block = _Block(users, movies, width)
        total, squares = np.zeros(block.vectors.shape, np.float32), np.zeros((width, width))
        for _, new, at, errors in block.solved(penalty, step):
            new[:, -1] = 1
            squares += at.shape[1] * (new.T @ new)
            order = np.argsort(at, axis=None, kind="stable")
            movie = at.reshape(-1)[order]
            start = np.flatnonzero(np.diff(movie, prepend=-1))
            total[movie[start]] += np.add.reduceat(new[order // at.shape[1]] * errors.reshape(-1)[order][:, None], start, axis=0)
        counts = np.bincount(block.at, minlength=len(block.ids))
        slopes = pa.chunked_array([_packed(total), _packed(squares.reshape(1, -1))])
        return pa.table({"movieId": pa.chunked_array([pa.array(block.ids), pa.array([None], pa.int64())]), "slope": slopes,
                         "n": pa.chunked_array([pa.array(counts), pa.array([len(block.at)])])})

    return run


def _moved(width: int, count: int, penalty: float, step: float):
    """Movies after a step along their slopes.

    The users of a movie are taken to spread like those of all ``count`` ratings, which holds for
    movies with many ratings; for others the step's own length counts.
    """
    def run(slopes: pa.Table, movies: pa.Table) -> pa.Table:
        if not len(movies):  # a part that no movie falls into gets the squares alone
            return movies.select(["movieId", "vector"])
        of_all = pc.is_null(slopes["movieId"])
        squares = _matrix(slopes["slope"].filter(of_all), width * width).sum(axis=0, dtype=float).reshape(width, width) / count
        spread, axes = np.linalg.eigh(squares)
        slopes = slopes.filter(pc.invert(of_all))
        ids, at = np.unique(slopes["movieId"].to_numpy(), return_inverse=True)
        order = np.argsort(at, kind="stable")
        start = np.flatnonzero(np.diff(at[order], prepend=-1))
        total = np.add.reduceat(_matrix(slopes["slope"], width)[order], start, axis=0, dtype=float)
        n = np.add.reduceat(slopes["n"].to_numpy()[order], start)[:, None]
        before = _matrix(movies["vector"], width)[np.argsort(movies["movieId"].to_numpy())].astype(float)
        change = ((total - penalty * n * before) @ axes) / (n * (spread + penalty) + 1 / step) @ axes.T
        return pa.table({"movieId": ids, "vector": _packed(before + change)})

    return run


def _users(width: int, penalty: float, step: float):
    def run(users: pa.Table, movies: pa.Table) -> pa.Table:
        out = np.zeros((len(users), width), np.float32)
        for some, new, _, _ in _Block(users, movies, width).solved(penalty, step):
            out[some] = new
        offsets = np.arange(len(out) + 1, dtype=np.int32) * (width - 1)
        return pa.table({"feed": users["feed"], "id": users["userId"], "bias": out[:, -1].copy(),
                         "factors": pa.ListArray.from_arrays(offsets, out[:, :-1].reshape(-1))})

    return run


def _start(rank: int, seed: int):
    """Small random factors that follow from the seed and a movie's key, and a bias of 0."""
    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            drawn = [np.append(np.random.default_rng([seed, key & (2**63 - 1)]).normal(0, 0.5 / rank ** 0.5, rank), 0) for key in batch["key"]]
            yield pd.DataFrame({"movieId": batch["movieId"], "vector": [v.astype(np.float32).tobytes() for v in drawn]})

    return vectors


@F.pandas_udf(ArrayType(FloatType()))
def _numbers(vectors: pd.Series) -> pd.Series:
    return vectors.map(lambda vector: np.frombuffer(vector, np.float32))


def fit_factors(train: DataFrame, rank: int = 100, penalty: float = 0.02, step: float = 0.1, sweeps: int = 5, seed: int = 42,
                keep: Callable[[DataFrame], DataFrame] = lambda table: table.checkpoint(), block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """Fit the model on every (feed, userId, movieId, rating) row of ``train``.

    Returns (side, feed, id, bias, factors): a row for each user and each movie, and one for the
    mean rating.  ``keep`` stores a table of movies so that later steps don't compute it again.
    """
    mean, count, n_movies = train.agg(F.avg("rating"), F.count("*"), F.approx_count_distinct("movieId")).first()
    spark, width = train.sparkSession, rank + 1
    blocks = max(spark.sparkContext.defaultParallelism, -(-count // block_ratings))
    block = F.pmod(F.xxhash64("feed", "userId"), F.lit(blocks)).alias("block")
    users = (train.dropna(subset=["feed", "userId", "movieId"])
             .select(block, "feed", "userId", "movieId", (F.col("rating") - F.lit(mean)).alias("y")).repartition(blocks, "block")
             .groupBy("block", "feed", "userId").agg(F.collect_list("movieId").alias("movies"), F.collect_list("y").alias("y")).persist())
    needed = users.select(F.col("block").alias("to"), F.explode("movies").alias("movieId")).distinct().persist()
    movies = keep(needed.select("movieId").distinct().select("movieId", F.xxhash64("movieId").alias("key")).mapInPandas(_start(rank, seed), VECTOR))

    def at_users(task, schema: str) -> DataFrame:
        return users.groupBy("block").cogroup(needed.join(movies, "movieId").groupBy("to")).applyInArrow(task, schema)

    parts = -(-n_movies // BLOCK_MOVIES) or 1
    part: Column = F.pmod(F.xxhash64("movieId"), F.lit(parts)).cast("int")
    for sweep in range(1, sweeps + 1):
        # A user's steps all start at 0: after so many sweeps they are as long together.
        slopes = at_users(_slopes(width, penalty, step * sweep), SLOPES)
        # The squares of every block go to all parts, so that slopes move on at once and are never stored.
        to = F.explode(F.when(F.col("movieId").isNull(), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(part)))
        movies = keep(slopes.select(to.alias("part"), "movieId", "slope", "n").groupBy("part").cogroup(movies.groupBy(part))
                      .applyInArrow(_moved(width, count, penalty, step), VECTOR))
    for table in (users, needed):
        table.unpersist()  # the caller computes what follows, when nobody can release them any more
    numbers = movies.select("movieId", _numbers("vector").alias("v"))
    sides = {"user": at_users(_users(width, penalty, step * (sweeps + 1)), FITTED),
             "item": numbers.select(F.lit(None).cast("string").alias("feed"), F.col("movieId").alias("id"),
                                    F.element_at("v", -1).alias("bias"), F.slice("v", 1, rank).alias("factors"))}
    rows = spark.createDataFrame([("global", None, None, mean, None)], "side string, feed string, id long, bias double, factors array<float>")
    for side, fitted in sides.items():
        rows = rows.unionByName(fitted.select(F.lit(side).alias("side"), "feed", "id", F.col("bias").cast("double"), "factors"))
    return rows
