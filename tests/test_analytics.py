"""Histograms, weighted score, profile quartiles and cleaning golden cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesift.operators import analytics as an
from cinesift.operators import cleaning as cl
from cinesift.functions import literals


def test_weighted_score_golden(spark):
    # made-up vote counts and averages for the test
    df = spark.createDataFrame([(20.0, 9.0), (100.0, 8.0), (400.0, 7.0), (1000.0, 6.0)],
                               "vote_count double, vote_average double")
    got = sorted(r.weighted_score for r in cl.weighted_score(df).collect())
    assert got == pytest.approx(sorted([7.5625, 7.589286, 7.267442, 6.472603]), abs=1e-6)


def test_histogram_golden(spark):
    vals = spark.createDataFrame([("m", float(x)) for x in range(5)], "measure string, value double")
    got = [r.n for r in an.histograms(vals, bins=4).orderBy("bin").collect()]
    assert got == [1, 1, 1, 2]
    const = spark.createDataFrame([("m", 7.0), ("m", 7.0)], "measure string, value double")
    rows = an.histograms(const, bins=4).orderBy("bin").collect()
    assert [r.n for r in rows] == [0, 0, 2, 0]
    assert rows[0].bin_lo == 6.5 and rows[-1].bin_hi == 7.5


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.integers(0, 50, 3000), np.full(2000, 7), rng.normal(0, 1, 500)])
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in x], "a double, b double")
    got = {r.column_name: r.q for r in an.exact_quantiles(df, ["a", "b"], accuracy=100).collect()}
    for name, scale in (("a", 1), ("b", 2)):
        assert got[name] == pytest.approx(list(np.quantile(x * scale, [0.25, 0.5, 0.75])))


def test_ratings_golden(spark):
    # made-up rating rows for the test, including a bad rating and a null
    rows = [(1, "f", 1, 10, "3"), (2, "f", 1, 10, "1"), (3, "f", 2, 10, "4"), (4, "f", 3, 10, None),
            (5, "f", 3, 10, "5"), (6, "f", 4, 10, "bad"), (7, "f", 4, 10, "2"), (8, "f", 1, 11, "2")]
    raw = spark.createDataFrame(rows, "line_no long, feed string, userId long, movieId long, rating string")
    clean = cl.clean_ratings(raw)
    assert sorted((r.userId, r.movieId, r.rating) for r in clean.collect()) == \
        [(1, 10, 3.0), (1, 11, 2.0), (2, 10, 4.0), (3, 10, 5.0)]
    stats = clean.groupBy("movieId").agg(F.avg("rating"), F.count("rating"), F.stddev_samp("rating"))
    got = {r[0]: tuple(r[1:]) for r in stats.collect()}
    assert got[10] == (4.0, 3, 1.0)


def test_literal_golden(spark):
    # made-up literals for the test, in the feeds' Python-repr style
    df = spark.createDataFrame([("[{'name': \"O'Hara\", 'photo': None}, {'id': 2}, {'name': 'None'}]",),
                                ("[{'name': 'a\\xa0b'}]",), ("junk",), ("[]",), (None,)], "s string")
    got = [r.n for r in df.select(literals.names_of(F.col("s")).alias("n")).collect()]
    assert got == [["O'Hara", "None"], ["a\xa0b"], [], [], []]


def test_summary_line(spark):
    from cinesift.functions.text import first_sentence
    df = spark.createDataFrame([("Dr. Vale returns.",), ("Short",)], "o string")
    assert [r[0] for r in df.select(first_sentence(F.col("o"))).collect()] == ["Dr.", "No description."]


def test_ratings_summary_does_not_multiply_ratings(spark):
    # made-up ratings: user 1 is in both feeds and so is movie 5
    df = spark.createDataFrame([("a", 1, 5, 4.0), ("a", 1, 6, 2.0), ("b", 1, 5, 3.0), ("b", 2, 5, 5.0)],
                               "feed string, userId long, movieId long, rating double")
    got = an.ratings_summary(df)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 2, 1, 2, 2.0, 4.0), ("all", 4, 3, 2, 2.0, 5.0), ("b", 2, 2, 1, 3.0, 5.0)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "rating" not in "".join(line for line in plan.splitlines() if "Expand" in line)
