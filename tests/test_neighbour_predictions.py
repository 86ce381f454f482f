"""Rating predictions from similar rated movies, against the rule applied pair by pair."""

import pytest

from cinesift.operators.collaborative import predict_knn


def test_predictions_follow_the_rule_however_pairs_and_neighbours_are_split(spark):
    ratings = [("m", u, m, float((u * m) % 9 + 1) / 2) for u in range(12) for m in range(20) if (u + m) % 3]
    similar = {(a, b): ((a * 7 + b * 3) % 11 - 1) / 10 for a in range(20) for b in range(a + 1, 20) if (a + b) % 4}
    # Movie 3 is wanted by every user; user 99 has no ratings and movie 50 no neighbours.
    pairs = [("m", u, 3) for u in range(12)] + [("m", u, u + 5) for u in range(12)] + [("m", 99, 3), ("m", 1, 50)]
    mean = sum(r[3] for r in ratings) / len(ratings)

    def expected(user, movie, k=3):
        near = sorted((-similar.get((min(movie, m), max(movie, m)), 0), m, r) for _, u, m, r in ratings if u == user)
        near = [x for x in near if x[0] < 0][:k]
        return sum(s * r for s, _, r in near) / sum(s for s, _, _ in near) if near else mean

    frames = (spark.createDataFrame(pairs, "feed string, userId long, movieId long"),
              spark.createDataFrame(ratings, "feed string, userId long, movieId long, rating double"),
              spark.createDataFrame([(a, b, s) for (a, b), s in similar.items()], "item_a long, item_b long, similarity double"))
    for sizes in ({}, {"block_neighbours": 50, "block_pairs": 2}):
        found = {(r["userId"], r["movieId"]): r["prediction"] for r in predict_knn(*frames, k=3, **sizes).collect()}
        assert found == {(u, m): pytest.approx(expected(u, m)) for _, u, m in pairs}
