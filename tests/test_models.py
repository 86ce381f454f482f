"""Models on planted data, and blocked scorers against brute force."""

import tracemalloc
import types

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinesift.operators import collaborative as cf
from cinesift.operators import quality as qm
from cinesift.operators import sampling as sp
from cinesift.operators.factors import fit_factors, solve_rows
from cinesift.session import ship_package


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up ratings from rank-3 factors plus biases and noise: 300 users, 200 items, 30% observed."""
    ship_package(spark)
    rng = np.random.default_rng(7)
    n_u, n_i = 300, 200
    p, q = rng.normal(0, 0.7, (n_u, 3)), rng.normal(0, 0.7, (n_i, 3))
    bu, bi = rng.normal(0, 0.3, n_u), rng.normal(0, 0.3, n_i)
    rows = []
    for u in range(n_u):
        for i in range(n_i):
            if rng.random() < 0.3:
                r = 3.4 + bu[u] + bi[i] + p[u] @ q[i] + rng.normal(0, 0.3)
                rows.append(("f", u, i, float(np.clip(np.round(r * 2) / 2, 0.5, 5.0))))
    return spark.createDataFrame(rows, "feed string, userId long, movieId long, rating double")


def test_factor_model_beats_baselines(spark, planted):
    split = sp.split_ratings(planted, seed=1)
    train = split.filter("side = 'train'").drop("side")
    test = split.filter("side = 'test'").drop("side")
    model = cf.FactorModel(fit_factors(train, rank=8))
    mu = model.mu().collect()[0].mu
    assert mu == pytest.approx(train.agg(F.avg("rating")).collect()[0][0])
    # one model row per training user and per training movie
    assert model.users().count() == train.select("feed", "userId").distinct().count()
    assert model.items().count() == train.select("movieId").distinct().count()

    def rmse(df):
        return df.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).collect()[0][0]

    full = rmse(cf.predict_ratings(test, model))
    bias = rmse(cf.bias_predictions(test, model))
    mean = rmse(test.withColumn("prediction", F.lit(mu)))
    assert full < bias < mean


def test_every_training_rating_counts(spark, planted):
    """A user and a movie known from one rating each, wherever it falls, get factors of their own."""
    single = spark.createDataFrame([("g", u, 1000 + u, 5.0) for u in range(60)], planted.schema)
    model = cf.FactorModel(fit_factors(planted.union(single), rank=4, sweeps=2))
    users, items = model.users().filter("feed = 'g'"), model.items().filter("movieId >= 1000")
    for rows, factors in ((users, "p"), (items, "q")):
        assert rows.filter(F.exists(factors, lambda x: x != 0)).count() == 60


def test_fit_stores_no_table_of_users(spark, planted):
    """Between sweeps only movies' vectors are stored: those of users would take more room than the ratings."""
    stored = []
    fit_factors(planted, rank=4, sweeps=1, keep=lambda table: stored.append(table.columns) or table.checkpoint())
    assert stored == [["movieId", "vector"]] * 2


def test_solved_rows_are_least_squares_near_the_last_ones():
    rng = np.random.default_rng(3)
    for n in (2, 9):  # fewer ratings than factors, and more
        given, rest, before = rng.normal(size=(5, n, 4)), rng.normal(size=(5, n)), rng.normal(size=(5, 4))
        new = solve_rows(before, given, rest, penalty=0.02, step=0.1, n=n)
        slope = np.einsum("rnk,rn->rk", given, np.einsum("rnk,rk->rn", given, new) - rest) + 0.02 * n * new + (new - before) / 0.1
        assert np.abs(slope).max() < 1e-9


def test_spread_rows_give_the_same_model(spark, planted):
    """Rows that are solved from the sums of several blocks end up as those of a single block do."""
    few = planted.filter("userId < 40 and movieId < 30")
    whole, spread = (sorted(fit_factors(few, rank=4, sweeps=2, block_ratings=n).collect(), key=lambda r: (r.side, r.id or 0))
                     for n in (10**6, 8))
    assert [r[:3] for r in whole] == [r[:3] for r in spread]
    assert np.allclose([[r.bias, *(r.factors or [0] * 4)] for r in whole], [[r.bias, *(r.factors or [0] * 4)] for r in spread], atol=1e-4)


def test_movies_moved_in_parts_give_the_same_model(spark, planted, monkeypatch):
    """However many tasks move the movies, even if some of them get none, each uses the sums of all ratings."""
    few, fitted = planted.filter("userId < 40 and movieId < 12"), []
    for size in (1000, 1):
        monkeypatch.setattr("cinesift.operators.factors.BLOCK_MOVIES", size)
        rows = fit_factors(few, rank=4, sweeps=2).filter("side = 'item'").orderBy("id").collect()
        fitted.append([[r.id, r.bias, *r.factors] for r in rows])
    assert len(fitted[0]) == 12 and np.allclose(*fitted, atol=1e-4)


def test_prediction_rules(spark):
    # a made-up two-factor model for the test
    rows = spark.createDataFrame(
        [("user", "f", 1, 0.2, [1.0, 0.5]), ("item", None, 10, -0.1, [0.4, 0.2]),
         ("item", None, 11, -0.1, [2.0, 2.0]), ("global", None, None, 3.5, None)],
        "side string, feed string, id long, bias double, factors array<double>")
    model = cf.FactorModel(rows)
    pairs = spark.createDataFrame([("f", 1, 10), ("f", 1, 11), ("f", 2, 10), ("f", 1, 12)],
                                  "feed string, userId long, movieId long")
    got = {(r.userId, r.movieId): r.prediction for r in cf.predict_ratings(pairs, model).collect()}
    assert got[(1, 10)] == pytest.approx(4.1)
    assert got[(1, 11)] == 5.0
    assert got[(2, 10)] == 3.5 and got[(1, 12)] == 3.5


def test_predictions_keep_every_pair_in_any_blocks(spark):
    # a made-up model; the pairs have a repeat, missing ids and a column of their own
    rows = spark.createDataFrame(
        [("user", "f", u, 0.1 * u, [1.0, 0.5 * u]) for u in range(4)] + [("item", None, 10 + i, -0.1, [0.25 * i, 0.5]) for i in range(3)]
        + [("global", None, None, 3.0, None)], cf.MODEL_SCHEMA)
    pairs = spark.createDataFrame([(True, "f", 1, 10), (False, "f", 1, 10), (None, "f", 3, 12), (True, "f", None, 11), (True, "f", 2, None),
                                   (True, "g", 1, 10)], "relevant boolean, feed string, userId long, movieId long")
    got = [sorted(map(str, cf.predict_ratings(pairs, cf.FactorModel(rows), block_pairs=n, block_users=n).collect())) for n in (1, 1000)]
    assert got[0] == got[1] and len(got[0]) == 6
    values = sorted(r.prediction for r in cf.predict_ratings(pairs, cf.FactorModel(rows)).collect())
    assert values == pytest.approx([3.0, 3.0, 3.0, 3.25, 3.25, 4.45])


def _brute_scores(users, items, mu):
    out = {}
    for u in users.itertuples():
        for i in items.itertuples():
            if pd.isna(u.b_u) or pd.isna(i.b_i):
                s = mu
            else:
                s = float(np.clip(mu + u.b_u + i.b_i + np.dot(u.p, i.q), 0.5, 5.0))
            out[(u.feed, u.userId, i.movieId)] = round(s, 9)
    return out


@pytest.mark.parametrize("pool", [3, None])
def test_pooled_top_k_matches_brute_force(spark, pool):
    # made-up factors and seen movies for the test
    rng = np.random.default_rng(3)
    users = pd.DataFrame({"feed": ["f"] * 6, "userId": list(range(6)),
                          "b_u": [0.1, -0.2, None, 0.0, 0.3, -0.1],
                          "p": [[float(x) for x in rng.normal(0, 1, 2)] for _ in range(6)]})
    items = pd.DataFrame({"movieId": [100 + i for i in range(9)], "idx": list(range(9)),
                          "b_i": [0.1, None, -0.3, 0.2, 0.0, 0.05, -0.1, 0.3, 0.2],
                          "q": [[float(x) for x in rng.normal(0, 1, 2)] for _ in range(9)]})
    seen = pd.DataFrame({"feed": ["f"] * 5, "userId": [0, 0, 1, 4, 4], "movieId": [100, 103, 101, 100, 101],
                         "idx": [0, 3, 1, 0, 1]})
    mu = 3.5
    s_users = spark.createDataFrame(users, "feed string, userId long, b_u double, p array<double>")
    s_items = spark.createDataFrame(items, "movieId long, idx long, b_i double, q array<double>")
    s_seen = spark.createDataFrame(seen, "feed string, userId long, movieId long, idx long")
    s_mu = spark.createDataFrame([(mu,)], "mu double")
    got = cf.pooled_top_k(s_users, s_items, s_seen, s_mu, pool, k=2, rank=2, block_items=2, user_block_rows=2)
    got = {(r.userId, r.rank): r.movieId for r in got.collect()}
    scores = _brute_scores(users, items, mu)
    for u in range(6):
        rated = set(seen[seen.userId == u].movieId)
        cand = [m for m in items.sort_values("idx").movieId if m not in rated]
        if pool is not None:
            cand = cand[:pool]
        best = sorted(cand, key=lambda m: (-scores[("f", u, m)], m))[:2]
        assert [got.get((u, r)) for r in (1, 2)] == best


@pytest.mark.parametrize("limit", [0, 1 << 20])
@pytest.mark.parametrize("with_seen", [False, True])
def test_user_item_scores_match_brute_force(spark, limit, with_seen):
    # made-up factors and seen pairs for the test
    rng = np.random.default_rng(5)
    users = pd.DataFrame({"feed": ["a", "b", "a", "b", "a"], "userId": [1, 1, 2, 3, 4],
                          "b_u": [0.1, None, -0.4, 0.2, 0.0],
                          "p": [[float(x) for x in rng.normal(0, 1, 3)] for _ in range(5)]})
    items = pd.DataFrame({"item": list(range(7)), "b_i": [0.1, 0.2, None, -0.2, 0.0, 0.3, -0.1],
                          "q": [[float(x) for x in rng.normal(0, 1, 3)] for _ in range(7)]})
    seen_rows = [("a", 1, 0), ("a", 1, 5), ("b", 3, 2), ("a", 4, 6)]
    seen = spark.createDataFrame(seen_rows, "feed string, userId long, item long") if with_seen else None
    got = cf.score_users_items(
        spark.createDataFrame(users, "feed string, userId long, b_u double, p array<double>"),
        spark.createDataFrame(items, "item long, b_i double, q array<double>"),
        spark.createDataFrame([(3.5,)], "mu double"), n=3, rank=3, seen=seen, user_block_rows=2,
        item_block_rows=3, broadcast_limit=limit)
    got = {(r.feed, r.userId, r.rank): r.item for r in got.collect()}
    scores = _brute_scores(users, items.rename(columns={"item": "movieId"}), 3.5)
    for u in users.itertuples():
        excluded = {m for f, uid, m in seen_rows if (f, uid) == (u.feed, u.userId)} if with_seen else set()
        cand = [m for m in items.item if m not in excluded]
        best = sorted(cand, key=lambda m: (-scores[(u.feed, u.userId, m)], m))[:3]
        assert [got[(u.feed, u.userId, r)] for r in (1, 2, 3)] == best


def test_item_neighbors_match_brute_force(spark):
    # made-up ratings for the test
    rows = [("f", 1, 10, 4.0), ("f", 1, 11, 3.0), ("f", 2, 10, 5.0), ("f", 2, 11, 1.0), ("f", 2, 12, 2.0),
            ("g", 1, 11, 2.5), ("g", 1, 12, 4.5), ("f", 3, 12, 3.0)]
    df = spark.createDataFrame(rows, "feed string, userId long, movieId long, rating double")
    got = {(r.item_a, r.item_b): (r.n_common, r.similarity)
           for r in cf.item_neighbors(df, item_block_rows=1, rater_block_rows=1).collect()}
    by_user = {}
    for f, u, m, r in rows:
        by_user.setdefault((f, u), {})[m] = r
    want = {}
    for a, b in [(10, 11), (10, 12), (11, 12)]:
        common = [v for v in by_user.values() if a in v and b in v]
        if common:
            s = sum(v[a] * v[b] for v in common)
            n = np.sqrt(sum(v[a] ** 2 for v in common) * sum(v[b] ** 2 for v in common))
            want[(a, b)] = (len(common), s / n)
    assert set(got) == set(want)
    for key, (n, s) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(s)


def test_ratings_go_only_to_blocks_with_a_movie_of_their_rater(spark):
    # made-up ratings: 50 raters with two movies each, in 40 blocks of movies
    df = spark.createDataFrame([("f", u, m, 3.0) for u in range(50) for m in (u, u + 1)], "feed string, userId long, movieId long, rating double")
    lists = cf.rated_lists(df, 40, 2).collect()
    assert len(lists) <= 100 and sum(len(r["_m"]) for r in lists) <= 150
    assert cf.item_neighbors(df, item_block_rows=1).count() == 50


def test_trees_learn_planted_signal(spark):
    """Made-up feature rows: the label depends on runtime and year only."""
    rng = np.random.default_rng(11)
    n = 400
    data = {f: rng.normal(0, 1, n) for f in qm.FEATURES}
    label = 6 + 1.5 * data["runtime"] - 1.0 * data["year"] + rng.normal(0, 0.1, n)
    pdf = pd.DataFrame({"item_id": np.arange(n), **data, "label": label})
    rows = spark.createDataFrame(pdf)
    split = sp.split_exact(rows, "item_id", 0.2, seed=3)
    train = split.filter("side = 'train'")
    test = split.filter("side = 'test'")
    assert test.count() == 80
    mean = train.agg(F.avg("label")).collect()[0][0]
    base = test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).collect()[0][0]
    forest = qm.fit_forest(train)
    err = qm.predict(forest, test).agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).collect()[0][0]
    assert err < base
    top = sorted(qm.feature_importances(forest), key=lambda x: -x[1])[:2]
    assert {f for f, _ in top} == {"runtime", "year"}


def test_ranking_many_items_takes_little_memory(spark):
    """Made-up factors: a few users rank 60,000 items, many of them with equal scores."""
    rng = np.random.default_rng(8)
    n = 60_000
    q = rng.normal(0, 0.3, (n, 8)).round(1)
    items = pd.DataFrame({"item": np.arange(n), "b_i": rng.normal(0, 0.5, n).round(1), "q": list(q)})
    p = rng.normal(0, 0.3, (200, 8)).round(1)
    users = pd.DataFrame({"feed": "a", "userId": np.arange(200), "b_u": rng.normal(0, 0.5, 200).round(1), "p": list(p)})
    arrays = cf._item_arrays(items, 3.5, 8, "mf", (0.0, 0.0, 0.0))
    tracemalloc.start()
    got = pd.concat(cf._broadcast_score_fn(types.SimpleNamespace(value=arrays), 10, 8)([users]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20  # all scores of the users take 96 MB
    scores = np.round(np.clip(3.5 + users.b_u.to_numpy()[:, None] + items.b_i.to_numpy() + p @ q.T, 0.5, 5), 9)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert got["item"].to_numpy().reshape(200, 10).tolist() == best.tolist()
    assert got["rank"].tolist() == list(range(1, 11)) * 200


def test_factors_are_kept_in_single_precision(spark):
    # made-up ratings
    df = spark.createDataFrame([("f", 1, 1, 4.0), ("f", 2, 1, 3.0), ("f", 2, 2, 5.0)], "feed string, userId long, movieId long, rating double")
    assert dict(fit_factors(df, rank=2, sweeps=1).dtypes)["factors"] == "array<float>"


def test_model_of_one_feed_holds_no_other_users(spark):
    # made-up model rows
    rows = [("user", "app", 1, 0.1, [1.0]), ("user", "f", 1, 0.2, [2.0]), ("item", None, 5, 0.3, [3.0]), ("global", None, None, 3.5, None)]
    model = cf.FactorModel(spark.createDataFrame(rows, cf.MODEL_SCHEMA)).of_feed("app")
    assert [(u.feed, u.b_u) for u in model.users().collect()] == [("app", 0.1)]
    assert model.items().count() == 1 and model.mu().first().mu == 3.5
