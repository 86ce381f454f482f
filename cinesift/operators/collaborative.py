"""Collaborative filtering: biased matrix factorisation, co-rating neighbours.

The factor model predicts ``mu + b_u + b_i + p_u . q_i``;
:mod:`cinesift.operators.factors` fits it.

Scoring every user against every item, and item-to-item co-rating
similarity, are blocked products (:mod:`cinesift.operators.blocks`): bounded
NumPy tasks over block pairs, each emitting only its best rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cinesift.functions.draws import uniform
from cinesift.operators import blocks
from cinesift.operators.common import top_n, with_stats

USER = ("feed", "userId")
MODEL_SCHEMA = "side string, feed string, id long, bias double, factors array<double>"


@dataclass
class FactorModel:
    """Model rows: side 'user' (feed, id), 'item' (id), 'global' (bias = mu)."""

    rows: DataFrame

    def users(self) -> DataFrame:
        return self.rows.filter(F.col("side") == "user").select(
            "feed", F.col("id").alias("userId"), F.col("bias").alias("b_u"), F.col("factors").alias("p"))

    def items(self) -> DataFrame:
        return self.rows.filter(F.col("side") == "item").select(
            F.col("id").alias("movieId"), F.col("bias").alias("b_i"), F.col("factors").alias("q"))

    def of_feed(self, feed: str) -> FactorModel:
        """The same model with only this feed's users, so that no step moves the others' vectors."""
        return FactorModel(self.rows.filter((F.col("side") != "user") | (F.col("feed") == feed)))

    def mu(self) -> DataFrame:
        return self.rows.filter(F.col("side") == "global").select(F.col("bias").alias("mu"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def held_slice(share: float = 0.05, seed: int = 42) -> Column:
    """Whether a training rating is held back for choosing blend weights."""
    return uniform(seed, "factor_validation", "feed", "userId", "movieId") < share


def clip(c: Column, lo: float = 0.5, hi: float = 5.0) -> Column:
    return F.least(F.lit(hi), F.greatest(F.lit(lo), c))


def _vectors(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as a matrix; null ones are left out."""
    full = lists.combine_chunks().drop_null()
    return full.flatten().to_numpy().reshape(len(full), -1) if len(full) else np.zeros((0, 0), np.float32)


def _explained(users: pa.Table, movies: pa.Table) -> pa.Table:
    """For each wanted movie of each user, its bias plus the product of both factors; null if it is unknown."""
    ids = movies["movieId"].to_numpy()
    order = np.argsort(ids)
    ids, bias = np.append(ids[order], 0), movies["b_i"].to_numpy()[order]
    p, q = _vectors(users["p"]), _vectors(movies["q"])[order]
    known, rows = users["p"].combine_chunks().is_valid().to_numpy(zero_copy_only=False), users["rows"].combine_chunks()
    wanted = pc.struct_field(rows.flatten(), "movieId")
    movie = wanted.fill_null(0).to_numpy()
    at = np.searchsorted(ids[:-1], movie)
    user = np.repeat(np.arange(len(users)), rows.value_lengths().to_numpy())
    found = np.flatnonzero((at < len(order)) & (ids[at] == movie) & wanted.is_valid().to_numpy(zero_copy_only=False) & known[user])
    out, place = np.full(len(movie), np.nan), np.cumsum(known) - 1
    for some in np.array_split(found, -(-len(found) // 100_000)) if len(found) else []:
        out[some] = bias[at[some]] + np.einsum("nk,nk->n", p[place[user[some]]], q[at[some]], dtype=float)
    offsets = np.append(0, np.cumsum(rows.value_lengths().to_numpy())).astype(np.int32)
    return users.drop(["p", "block"]).append_column("own", pa.ListArray.from_arrays(offsets, pa.array(out, from_pandas=True)))


def _with_factors(pairs: DataFrame, model: FactorModel, block_pairs: int, block_users: int) -> DataFrame:
    """Add ``b_u`` and ``own``, the movie's bias plus ``p.q``.

    A vector takes more room than many pairs.  So pairs go to blocks of users, each user's vector goes
    there once, and each movie's once to every block that wants it.
    """
    others = [c for c in pairs.columns if c not in USER]
    users = model.users().withColumn("p", F.col("p").cast("array<float>"))
    blocks = max(pairs.sparkSession.sparkContext.defaultParallelism, -(-pairs.count() // block_pairs), -(-users.count() // block_users))
    block = F.pmod(F.xxhash64(*USER), F.lit(blocks)).alias("block")
    rows = pairs.select(block, *USER, F.struct(*others).alias("row"))
    both = rows.unionByName(users.select(block, *USER, "b_u", "p"), allowMissingColumns=True).repartition(blocks, "block")
    left = (both.groupBy("block", *USER).agg(F.collect_list("row").alias("rows"), F.first("b_u", True).alias("b_u"), F.first("p", True).alias("p"))
            .filter(F.size("rows") > 0))
    movies = (pairs.select(block.alias("to"), "movieId").distinct()
              .join(model.items().withColumn("q", F.col("q").cast("array<float>")), "movieId"))
    schema = StructType([f for f in left.schema if f.name not in ("block", "p")]).add("own", ArrayType(DoubleType()))
    met = left.groupBy("block").cogroup(movies.groupBy("to")).applyInArrow(_explained, schema)
    return met.select(*USER, "b_u", F.inline(F.arrays_zip("rows", "own"))).select(*USER, "rows.*", "b_u", "own")


def predict_ratings(pairs: DataFrame, model: FactorModel, use_factors: bool = True,
                    block_pairs: int = 3_000_000, block_users: int = 300_000) -> DataFrame:
    """Add ``prediction``: clipped ``mu + b_u + b_i + p.q``; ``mu`` if either id is unknown."""
    if use_factors:
        joined = _with_factors(pairs, model, block_pairs, block_users)
    else:
        joined = (pairs.join(model.users().drop("p"), list(USER), "left")
                  .join(model.items().select("movieId", F.col("b_i").alias("own")), "movieId", "left"))
    known = F.col("b_u").isNotNull() & F.col("own").isNotNull()
    pred = F.when(known, clip(F.col("mu") + F.col("b_u") + F.col("own"))).otherwise(F.col("mu"))
    return with_stats(joined, model.mu()).withColumn("prediction", pred).select(*pairs.columns, "prediction")


def bias_predictions(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """The bias-only model ``mu + b_u + b_i`` (clipped; ``mu`` for unknown ids)."""
    return predict_ratings(pairs, model, use_factors=False)


# --------------------------------------------------------------------------- blocked scoring
def _score_task(n: int, rank: int, mode: str, weights: tuple[float, float, float]):
    """Per (user block, item block): score all pairs, keep each user's best n."""
    w_content, w_mf, w_ens = weights

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        cols = {"feed": pd.Series([], dtype="object"), "userId": pd.Series([], dtype="int64"),
                "item": pd.Series([], dtype="int64"), "score": pd.Series([], dtype="float64")}
        users = left[left["_kind"] == "u"]
        if users.empty or right.empty:
            return pd.DataFrame(cols)
        mu = float(right["mu"].iat[0])
        known_u = users["b_u"].notna().to_numpy()
        bu = users["b_u"].fillna(0.0).to_numpy()
        p = np.stack([np.asarray(x, dtype=np.float64) if x is not None else np.zeros(rank)
                      for x in users["p"]]) if len(users) else np.zeros((0, rank))
        known_i = right["b_i"].notna().to_numpy()
        bi = right["b_i"].fillna(0.0).to_numpy()
        q = np.stack([np.asarray(x, dtype=np.float64) if x is not None else np.zeros(rank)
                      for x in right["q"]])
        mf = mu + bu[:, None] + bi[None, :] + p @ q.T
        mf = np.clip(mf, 0.5, 5.0)
        mf = np.where(known_u[:, None] & known_i[None, :], mf, mu)
        if mode == "blend":
            scores = (w_content * right["weighted"].to_numpy()[None, :] + w_mf * 2.0 * mf
                      + w_ens * right["ensemble"].to_numpy()[None, :])
        else:
            scores = mf
        scores = np.round(scores, 9)
        item_ids = right["item"].to_numpy(dtype=np.int64)
        seen = left[left["_kind"] == "s"]
        if not seen.empty:
            urow = pd.Index(list(zip(users["feed"], users["userId"])))
            r = urow.get_indexer(list(zip(seen["feed"], seen["userId"])))
            c = pd.Index(item_ids).get_indexer(seen["item"])
            ok = (r >= 0) & (c >= 0)
            scores[r[ok], c[ok]] = -np.inf
        k = min(n, scores.shape[1])
        # best k per user: partial selection, then an exact sort of the k
        order = np.lexsort((np.broadcast_to(item_ids, scores.shape), -scores), axis=1)[:, :k]
        rows = np.repeat(np.arange(scores.shape[0]), k)
        picked = order.reshape(-1)
        vals = scores[rows, picked]
        keep = np.isfinite(vals)
        return pd.DataFrame({"feed": users["feed"].to_numpy()[rows][keep],
                             "userId": users["userId"].to_numpy(dtype=np.int64)[rows][keep],
                             "item": item_ids[picked][keep], "score": vals[keep]})
    return run


BROADCAST_LIMIT_BYTES = 256 << 20


#: Users and items that are scored together; their scores fit a processor's cache.
TILE_USERS, TILE_ITEMS = 128, 4096


def _best_items(users: pd.DataFrame, items: dict, n: int, rank: int) -> pd.DataFrame:
    """The best ``n`` items of some users.

    Every item is scored in single precision first.  Only those that may be among the best, as far
    as its rounding errors allow, are scored in double precision and ranked.
    """
    mu, ids, b_i, known_i, q, weight, extra = (items[k] for k in ("mu", "ids", "b_i", "known", "q", "weight", "extra"))
    known_u, b_u = users["b_u"].notna().to_numpy(), users["b_u"].fillna(0.0).to_numpy(dtype=np.float64)
    p = np.stack([np.asarray(x, dtype=np.float64) if x is not None else np.zeros(rank) for x in users["p"]])
    short_p, short_b = p.astype(np.float32), b_u.astype(np.float32)[:, None]
    margin = 2.0 ** -22 * ((rank + 8) * weight * (10 + np.abs(b_u).max() + np.linalg.norm(p, axis=1).max() * items["longest"]) + items["most"])
    row, at, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    seen_row = seen_at = row
    if "seen" in users:
        lists = [np.zeros(0, np.int64) if x is None else np.asarray(x, np.int64) for x in users["seen"]]
        seen_row, seen = np.repeat(np.arange(len(users)), [len(x) for x in lists]), np.concatenate(lists)
        seen_at = pd.Index(ids).get_indexer(seen)
    least = np.full(len(users), -np.inf)
    for start in range(0, len(ids), TILE_ITEMS):
        tile = slice(start, start + TILE_ITEMS)
        rough = short_p @ q[tile].astype(np.float32, copy=False).T
        rough += (mu + b_i[tile]).astype(np.float32)
        rough += short_b
        np.clip(rough, 0.5, 5.0, out=rough)
        rough[~known_u] = mu
        rough[:, ~known_i[tile]] = mu
        rough *= weight
        rough += extra[tile].astype(np.float32)
        here = (seen_at >= start) & (seen_at < start + TILE_ITEMS)
        rough[seen_row[here], seen_at[here] - start] = -np.inf
        limit = least - margin
        if rough.shape[1] >= n and np.isinf(least).any():
            limit = np.maximum(limit, np.partition(rough, -n, axis=1)[:, -n] - 2 * margin)
        r, c = np.nonzero(rough >= limit.astype(np.float32)[:, None])
        found = np.isfinite(rough[r, c])
        r, c = r[found], c[found] + start
        if not len(r):
            continue
        mf = np.concatenate([np.einsum("nk,nk->n", p[r[s:s + 50_000]], q[c[s:s + 50_000]], dtype=np.float64) for s in range(0, len(r), 50_000)])
        mf = np.where(known_u[r] & known_i[c], np.clip(mu + b_u[r] + b_i[c] + mf, 0.5, 5.0), mu)
        row, at, score = np.append(row, r), np.append(at, c), np.append(score, np.round(weight * mf + extra[c], 9))
        order = np.lexsort((ids[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        least[row[place == n - 1]] = score[place == n - 1]
        row, at, score = (x[place < n] for x in (row, at, score))
    return pd.DataFrame({"feed": users["feed"].to_numpy()[row], "userId": users["userId"].to_numpy()[row], "item": ids[at], "score": score,
                         "rank": np.arange(len(row)) - np.searchsorted(row, row) + 1})


def _broadcast_score_fn(bc, n: int, rank: int):
    """Score each batch of users against the broadcast item arrays; keep each user's best n."""
    def run(batches):
        for users in batches:
            if len(users):
                yield pd.concat([_best_items(users.iloc[s:s + TILE_USERS], bc.value, n, rank) for s in range(0, len(users), TILE_USERS)])
    return run


def _item_arrays(local: pd.DataFrame, mu: float, rank: int, mode: str, weights: tuple[float, float, float]) -> dict:
    """Arrays of all items, those first that score high with most users."""
    known, b_i = local["b_i"].notna().to_numpy(), local["b_i"].fillna(0.0).to_numpy(dtype=np.float64)
    weight, extra = 1.0, np.zeros(len(local))
    if mode == "blend":
        weight, extra = weights[1] * 2.0, weights[0] * local["weighted"].to_numpy(float) + weights[2] * local["ensemble"].to_numpy(float)
    order = np.argsort(-(weight * b_i + extra), kind="stable")
    q = np.zeros((len(local), rank))
    for to, at in enumerate(order):
        if local["q"].iat[at] is not None:
            q[to] = local["q"].iat[at]
    short = q.astype(np.float32)
    return {"mu": mu, "ids": local["item"].to_numpy(dtype=np.int64)[order], "b_i": b_i[order], "known": known[order], "weight": weight, "extra": extra[order],
            "q": short if (short == q).all() else q, "longest": np.linalg.norm(q, axis=1).max(initial=0), "most": np.abs(extra).max(initial=0)}


def score_users_items(users: DataFrame, items: DataFrame, mu: DataFrame, n: int, rank: int,
                      mode: str = "mf", weights=(0.40, 0.35, 0.25), seen: DataFrame | None = None,
                      user_block_rows: int = 4096, item_block_rows: int = 4096,
                      n_users: int | None = None, n_items: int | None = None,
                      broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Each user's best ``n`` items under the factor (or blend) score.

    ``users``: (feed, userId, b_u, p); ``items``: (item, b_i, q[, weighted,
    ensemble]); ``seen``: optional (feed, userId, item) pairs to exclude.
    Returns (feed, userId, item, score, rank) with ties broken by item id.

    When the item arrays fit under ``broadcast_limit`` bytes (their size is
    computed from the item count and rank before anything is moved), they
    are broadcast once and every user partition is scored in place -- no
    shuffle of users or items.  Larger item tables use the blocked product.
    """
    n_items = n_items if n_items is not None else items.count()
    if n_items * (rank + 4) * 8 <= broadcast_limit:
        spark = users.sparkSession
        cols = ["item", "b_i", "q"] + (["weighted", "ensemble"] if mode == "blend" else [])
        local = items.select(*cols).orderBy("item").toPandas()
        bc = spark.sparkContext.broadcast(_item_arrays(local, float(mu.collect()[0][0]), rank, mode, weights))
        u = users.select("feed", "userId", "b_u", "p")
        if seen is not None:
            lists = seen.groupBy("feed", "userId").agg(F.collect_list("item").alias("seen"))
            u = u.join(lists, ["feed", "userId"], "left")
        schema = "feed string, userId long, item long, score double, rank int"
        return u.mapInPandas(_broadcast_score_fn(bc, n, rank), schema)
    n_users = n_users if n_users is not None else users.count()
    ub = blocks.block_count(n_users, user_block_rows)
    ib = blocks.block_count(n_items, item_block_rows)
    u = users.select("feed", "userId", "b_u", "p").withColumn("_kind", F.lit("u")) \
             .withColumn("item", F.lit(None).cast("long")) \
             .withColumn("_b", blocks.block_of(F.xxhash64("feed", "userId"), ub))
    left = blocks.to_all_pairs(u, "_b", ib, "left")
    if seen is not None:
        s = (seen.select("feed", "userId", "item")
             .withColumn("_kind", F.lit("s")).withColumn("b_u", F.lit(None).cast("double"))
             .withColumn("p", F.lit(None).cast("array<double>"))
             .withColumn("_bi", blocks.block_of(F.xxhash64("feed", "userId"), ub))
             .withColumn("_bj", blocks.block_of(F.col("item"), ib))
             .withColumn("_b", F.col("_bi")))
        left = left.unionByName(s)
    extra = ["weighted", "ensemble"] if mode == "blend" else []
    it = with_stats(items.select("item", "b_i", "q", *extra), mu) \
        .withColumn("_b", blocks.block_of(F.col("item"), ib))
    right = blocks.to_all_pairs(it, "_b", ub, "right")
    schema = "feed string, userId long, item long, score double"
    scored = (left.groupBy("_bi", "_bj").cogroup(right.groupBy("_bi", "_bj"))
              .applyInPandas(_score_task(n, rank, mode, weights), schema))
    return top_n(scored, ["feed", "userId"], [F.col("score").desc(), F.col("item").asc()], n)


# --------------------------------------------------------------------------- co-rating neighbours
def rated_lists(ratings: DataFrame, nb: int, ub: int) -> DataFrame:
    """Each rater's movies and ratings, rarest movie first, once for each movie block in the list, from its first movie on."""
    r = ratings.groupBy(*USER, "movieId").agg(F.sum("rating").alias("rating"))
    counts = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("_n"))
    lists = (r.join(counts, "movieId").repartition(ub, *USER)
             .groupBy(*USER).agg(F.sort_array(F.collect_list(F.struct("_n", "movieId", "rating"))).alias("_l"))
             .select(F.col("_l.movieId").alias("_m"), F.col("_l.rating").alias("_r")))
    block = F.transform("_m", lambda m: blocks.block_of(m, nb))
    return (lists.withColumn("_bs", block).withColumn("_b", F.explode(F.array_distinct("_bs")))
            .withColumn("_from", F.array_position("_bs", F.col("_b")).cast("int"))
            .select("_b", *[F.slice(c, F.col("_from"), F.size(c)).alias(c) for c in ("_m", "_r")]))


def item_neighbors(ratings: DataFrame, item_block_rows: int = 1024, rater_block_rows: int = 65536,
                   n_items: int | None = None, n_raters: int | None = None) -> DataFrame:
    """Cosine of every co-rated movie pair over its common raters only.

    Each rater's movies are listed from the rarest to the most rated, and the list goes once to every
    movie block that it has a movie of.  There each such movie meets those after it.  So a
    pair's raters all meet in the block of its rarer movie, and a very popular movie
    has few pairs of its own.  At most about ``item_block_rows`` movies or
    ``rater_block_rows`` raters make up a block.  Ratings of 0 are not expected (the scale starts at 0.5).
    """
    n_items = n_items if n_items is not None else ratings.select("movieId").distinct().count()
    n_raters = n_raters if n_raters is not None else ratings.select(*USER).distinct().count()
    least = ratings.sparkSession.sparkContext.defaultParallelism
    nb, ub = max(least, blocks.block_count(n_items, item_block_rows)), max(least, blocks.block_count(n_raters, rater_block_rows))
    sent = rated_lists(ratings, nb, ub).filter(F.size("_m") > 1).repartition(nb, "_b")
    own = (sent.select("_b", "_m", "_r", F.posexplode("_m").alias("_at", "item_a")).filter(blocks.block_of(F.col("item_a"), nb) == F.col("_b"))
           .select("_b", "item_a", F.element_at("_r", F.col("_at") + 1).alias("_ra"),
                   *[F.slice(c, F.col("_at") + 2, F.size(c)).alias(c) for c in ("_m", "_r")]))
    pairs = own.select("_b", "item_a", "_ra", F.inline(F.arrays_zip("_m", "_r"))).withColumnsRenamed({"_m": "item_b", "_r": "_rb"})
    sums = pairs.groupBy("_b", "item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n_common"), F.sum(F.col("_ra") * F.col("_rb")).alias("s_ab"),
        F.sum(F.col("_ra") * F.col("_ra")).alias("s_aa"), F.sum(F.col("_rb") * F.col("_rb")).alias("s_bb"))
    return sums.select(F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), "n_common",
                       (F.col("s_ab") / F.sqrt(F.col("s_aa") * F.col("s_bb"))).alias("similarity"))


def _knn_task(k: int):
    """For each wanted (user, movie), the weighted mean over the ``k`` rated movies most similar to it."""
    def run(wanted: pa.Table, similar: pa.Table) -> pa.Table:
        others, other = np.unique(similar["other"].to_numpy(), return_inverse=True)
        targets, target = np.unique(similar["target"].to_numpy(), return_inverse=True)
        key = target * len(others) + other
        order = np.argsort(key)
        key, similarity = key[order], similar["similarity"].to_numpy()[order]
        rated = wanted["rated"].combine_chunks()
        row = np.repeat(np.arange(len(wanted)), rated.value_lengths().to_numpy())
        movie, rating = (pc.struct_field(rated.flatten(), f).to_numpy() for f in ("other", "r_other"))
        goal = wanted["target"].to_numpy()[row]
        if len(key):
            at_t, at_o = (np.minimum(np.searchsorted(ids, x), len(ids) - 1) for ids, x in ((targets, goal), (others, movie)))
            sought = at_t * len(others) + at_o
            at = np.minimum(np.searchsorted(key, sought), len(key) - 1)
            found = np.flatnonzero((targets[at_t] == goal) & (others[at_o] == movie) & (key[at] == sought))
        else:
            at = found = np.zeros(0, int)
        row, movie, rating, weight = row[found], movie[found], rating[found], similarity[at[found]]
        order = np.lexsort((movie, -weight, row))
        order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
        row, rating, weight = row[order], rating[order], weight[order]
        total = np.bincount(row, weight, len(wanted))
        met = np.flatnonzero(total)
        return wanted.select(["feed", "userId", "target"]).take(met).append_column(
            "knn", pa.array(np.bincount(row, weight * rating, len(wanted))[met] / total[met]))
    return run


def predict_knn(pairs: DataFrame, ratings: DataFrame, neighbours: DataFrame, k: int = 40,
                block_neighbours: int = 1_000_000, block_pairs: int = 50_000) -> DataFrame:
    """Similarity-weighted mean of the user's ``k`` most similar rated movies.

    For a (user, movie) pair the candidates are the movies the user rated
    that have a positive similarity to the target; with none, the global
    mean.  Each pair takes the user's ratings along as one list to a block of target
    movies, where their neighbours are.  So candidates are never rows of a shuffle.  The
    pairs of a block with many are split, and its neighbours go to each part.
    """
    nb = blocks.block_count(2 * neighbours.count(), block_neighbours)
    target = blocks.block_of(F.col("target"), nb).alias("_b")
    goals = pairs.select(*USER, F.col("movieId").alias("target")).dropna().distinct()
    parts = goals.groupBy(target).agg(F.ceil(F.count(F.lit(1)) / block_pairs).alias("_parts"))
    rated = (ratings.select(*USER, F.struct(F.col("movieId").alias("other"), F.col("rating").alias("r_other")).alias("_r"))
             .filter(F.col("_r.other").isNotNull() & F.col("_r.r_other").isNotNull()).groupBy(*USER).agg(F.collect_list("_r").alias("rated")))
    wanted = (goals.join(rated, list(USER)).select("*", target).join(F.broadcast(parts), "_b")
              .select("_b", F.pmod(F.xxhash64(*USER), "_parts").alias("_part"), *USER, "target", "rated"))
    ends = F.array(*[F.struct(F.col(a).alias("target"), F.col(b).alias("other")) for a, b in (("item_a", "item_b"), ("item_b", "item_a"))])
    similar = (neighbours.filter(F.col("similarity") > 0).select(F.inline(ends), "similarity").select("*", target).join(F.broadcast(parts), "_b")
               .select("_b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"), "target", "other", "similarity"))
    est = (wanted.groupBy("_b", "_part").cogroup(similar.groupBy("_b", "_part"))
           .applyInArrow(_knn_task(k), "feed string, userId long, target long, knn double"))
    out = (with_stats(pairs, ratings.agg(F.avg("rating").alias("mu")))
           .join(est.withColumnRenamed("target", "movieId"), ["feed", "userId", "movieId"], "left"))
    return out.withColumn("prediction", F.coalesce("knn", "mu")).drop("knn", "mu")


# --------------------------------------------------------------------------- pooled ranking
def _pool_task(pool: int | None, k: int, rank: int):
    """Per (user block, item range block): rank each user's pool slice, keep the best k."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out_cols = {"feed": pd.Series([], dtype="object"), "userId": pd.Series([], dtype="int64"),
                    "movieId": pd.Series([], dtype="int64"), "score": pd.Series([], dtype="float64")}
        users = left[left["_kind"] == "u"]
        if users.empty or right.empty:
            return pd.DataFrame(out_cols)
        right = right.sort_values("idx")
        mu = float(right["mu"].iat[0])
        known_u = users["b_u"].notna().to_numpy()
        bu = users["b_u"].fillna(0.0).to_numpy()
        p = np.stack([np.asarray(x, dtype=np.float64) if x is not None else np.zeros(rank) for x in users["p"]])
        known_i = right["b_i"].notna().to_numpy()
        bi = right["b_i"].fillna(0.0).to_numpy()
        q = np.stack([np.asarray(x, dtype=np.float64) if x is not None else np.zeros(rank) for x in right["q"]])
        scores = np.clip(mu + bu[:, None] + bi[None, :] + p @ q.T, 0.5, 5.0)
        scores = np.where(known_u[:, None] & known_i[None, :], scores, mu)
        scores = np.round(scores, 9)
        ukey = pd.Index(list(zip(users["feed"], users["userId"])))
        movie_ids = right["movieId"].to_numpy(dtype=np.int64)
        unseen = np.ones(scores.shape, dtype=bool)
        seen = left[left["_kind"] == "s"]
        if not seen.empty:
            r = ukey.get_indexer(list(zip(seen["feed"], seen["userId"])))
            c = pd.Index(movie_ids).get_indexer(seen["movieId"])
            ok = (r >= 0) & (c >= 0)
            unseen[r[ok], c[ok]] = False
        # position of each unrated movie in the user's pool: earlier blocks' count + order here
        position = users["_offset"].to_numpy()[:, None] + np.cumsum(unseen, axis=1)
        keep = unseen if pool is None else unseen & (position <= pool)
        scores = np.where(keep, scores, -np.inf)
        kk = min(k, scores.shape[1])
        least = np.partition(scores, -kk, axis=1)[:, -kk]
        rows, picked = np.nonzero((scores >= least[:, None]) & keep)
        order = np.lexsort((movie_ids[picked], -scores[rows, picked], rows))
        rows, picked = rows[order], picked[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < kk
        rows, picked = rows[best], picked[best]
        return pd.DataFrame({"feed": users["feed"].to_numpy()[rows],
                             "userId": users["userId"].to_numpy(dtype=np.int64)[rows],
                             "movieId": movie_ids[picked], "score": scores[rows, picked]})
    return run


def pooled_top_k(users: DataFrame, items: DataFrame, seen: DataFrame, mu: DataFrame, pool: int | None,
                 k: int = 4, rank: int = 100, block_items: int = 2048, user_block_rows: int = 4096,
                 n_items: int | None = None, n_users: int | None = None) -> DataFrame:
    """Each user's best ``k`` movies among their first ``pool`` unrated movies in index order.

    ``items``: (movieId, idx, b_i, q) with a dense 0-based ``idx``; ``users``:
    (feed, userId, b_u, p); ``seen``: (feed, userId, movieId, idx).  Movies are
    cut into index ranges; a prefix of the user's seen counts per range tells
    each task where the user's pool stands, and users are only sent to the
    ranges their pool reaches.  ``pool=None`` ranks every unrated movie.
    """
    n_items = n_items if n_items is not None else items.count()
    n_users = n_users if n_users is not None else users.count()
    nb = blocks.block_count(n_items, block_items)
    ub = blocks.block_count(n_users, user_block_rows)
    seen = seen.withColumn("_j", (F.col("idx") / block_items).cast("int"))
    counts = seen.groupBy("feed", "userId", "_j").agg(F.count(F.lit(1)).alias("_c"))
    per_user = counts.groupBy("feed", "userId").agg(F.map_from_entries(F.collect_list(F.struct("_j", "_c"))).alias("_cm"))
    ublock = blocks.block_of(F.xxhash64("feed", "userId"), ub)
    spans = users.join(per_user, ["feed", "userId"], "left").select(
        "feed", "userId", "b_u", "p", ublock.alias("_bi"),
        F.coalesce("_cm", F.create_map().cast("map<int,bigint>")).alias("_cm"))
    # unrated movies in ranges before j: j * size minus the seen count there
    before = F.aggregate(F.map_entries("_cm"), F.lit(0).cast("long"),
                         lambda acc, e: acc + F.when(e["key"] < F.col("_bj"), e["value"]).otherwise(F.lit(0)))
    offset = (F.col("_bj") * F.lit(block_items)).cast("long") - before
    left_users = (spans.select("*", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("_bj"))
                  .withColumn("_offset", offset))
    if pool is not None:
        left_users = left_users.filter(F.col("_offset") < pool)
    reached = left_users.select(F.col("_bi").alias("_to"), F.col("_bj").alias("_range")).distinct() \
        .select(F.col("_to").alias("_bi"), F.col("_range").alias("_bj"))
    left_users = left_users.select("feed", "userId", "b_u", "p", "_bi", "_bj", "_offset",
                                   F.lit("u").alias("_kind"), F.lit(None).cast("long").alias("movieId"))
    left_seen = (seen.join(spans.select("feed", "userId", "_bi"), ["feed", "userId"])
                 .select("feed", "userId", F.lit(None).cast("double").alias("b_u"),
                         F.lit(None).cast("array<double>").alias("p"), "_bi", F.col("_j").alias("_bj"),
                         F.lit(None).cast("long").alias("_offset"), F.lit("s").alias("_kind"), "movieId"))
    left = left_users.unionByName(left_seen)
    right = (with_stats(items.select("movieId", "idx", "b_i", "q"), mu)
             .withColumn("_bj", (F.col("idx") / block_items).cast("int")))
    right = right.join(reached, "_bj")
    schema = "feed string, userId long, movieId long, score double"
    best = (left.groupBy("_bi", "_bj").cogroup(right.groupBy("_bi", "_bj"))
            .applyInPandas(_pool_task(pool, k, rank), schema))
    return top_n(best, ["feed", "userId"], [F.col("score").desc(), F.col("movieId").asc()], k)
