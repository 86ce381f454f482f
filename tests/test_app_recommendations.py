"""Recommendations for app users against a plain ranking with the saved models."""

import numpy as np
import pytest

from cinesift.operators import collaborative as cf
from cinesift.plans import activity_jobs, model_jobs, ranking_jobs
from cinesift.plans.context import context


def test_app_users_get_their_best_unseen_titles(spark, sf001):
    got = ranking_jobs.recommend_for_app_users_job(spark, sf001).toPandas()
    ctx = context(spark, sf001)
    history = activity_jobs.user_history_state_job(spark, sf001).toPandas()
    numbers = {r.user_id: r.userId for r in ctx.store.read("app_users").collect()}
    model = cf.FactorModel(ctx.store.read("app_factor_model"))
    users = {r.userId: r for r in model.users().filter("feed = 'app'").collect()}
    items = {r.movieId: r for r in model.items().collect()}
    mu = model.mu().first().mu
    movie = ctx.links.toPandas().groupby("tmdbId")["movieId"].min().to_dict()
    scores = model_jobs.catalog_scores(ctx).toPandas()
    seen = history.groupby("user_id")["movie_id"].agg(set).to_dict()
    assert set(got.user_id) == set(history.user_id) == set(numbers)
    rated = history[history.rated_at.notna() & history.movie_id.isin({str(k) for k in movie})]
    assert set(users) == {numbers[u] for u in rated.user_id}  # each has a row of their own in the model

    def prediction(user_id, item_id):
        u, i = users.get(numbers[user_id]), items.get(movie.get(item_id))
        return mu if u is None or i is None else float(np.clip(mu + u.b_u + i.b_i + np.dot(u.p, i.q), 0.5, 5))

    for user_id, rows in got.groupby("user_id"):
        best = sorted((-round(0.4 * s.weighted_score + 0.7 * prediction(user_id, s.item_id) + 0.25 * s.ensemble_score, 9), s.item_id)
                      for s in scores.itertuples() if str(s.item_id) not in seen[user_id])[:5]
        rows = rows.sort_values("rank")
        assert list(rows.item_id) == [item for _, item in best] and list(rows["rank"]) == list(range(1, len(best) + 1))
        assert list(rows.prediction) == pytest.approx([prediction(user_id, item) for _, item in best])
        assert list(rows.blend_score) == pytest.approx([-score for score, _ in best])
