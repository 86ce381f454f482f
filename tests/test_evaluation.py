"""Candidates, hit rates and fused lists: each brings a user's rows together once."""

import numpy as np
from pyspark.sql import functions as F
from cinesift.operators import ranking as rk

RATED = "feed string, userId long, movieId long, rating double"


def shuffles(df, *keys):
    """How often the plan deals rows by exactly these columns."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    return sum([part.split("#")[0].strip() for part in line.split(",")[:len(keys)]] == list(keys) for line in lines)


def _scored(spark):
    """Made-up signals with many ties: 40 users with 12 candidates each, the last ten without a relevant one."""
    rng = np.random.default_rng(4)
    rows = [("f", u, m, bool(m < 2 and u < 30), *(float(x) for x in rng.integers(1, 4, 3))) for u in range(40) for m in rng.permutation(12).tolist()]
    return rows, spark.createDataFrame(rows, "feed string, userId long, movieId long, relevant boolean, weighted double, mf double, ensemble double")


def _hits(rows, score):
    best = {u: sorted((-score(r), r[2], r[3]) for r in rows if r[1] == u)[:4] for u in range(40)}
    return sum(any(relevant for _, _, relevant in b) for b in best.values())


def test_fused_lists_are_dealt_once_by_request(spark):
    # made-up lists
    content = spark.createDataFrame([("r", 1, 0.9), ("r", 2, 0.5)], "request string, item_id long, score double")
    collab = spark.createDataFrame([("r", 2, 4.0), ("r", 3, 5.0), ("s", 3, 3.0)], "request string, item_id long, score double")
    ensemble = spark.createDataFrame([(1, 6.0), (2, 8.0)], "item_id long, ensemble_score double")
    fused = rk.fuse_recommendations(content, collab, F.broadcast(ensemble))
    assert [(r.request, r.item_id, r.fused) for r in fused.orderBy("request", "rank").collect()] == [
        ("r", 2, round(0.4 * 5 / 9 + 0.35 * 0.8 + 0.25, 4)), ("r", 1, 0.5875), ("r", 3, 0.35), ("s", 3, 1.0)]
    assert shuffles(fused, "request") == 1
