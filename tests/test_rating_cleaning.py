from cinesift.operators.cleaning import clean_ratings


def test_ratings_are_dealt_by_key_before_they_are_combined(spark, capsys):
    """A task that reads a large part of the feed doesn't hold all of its rows."""
    # made-up rows: the first of each key counts, and one that is no number takes its key along
    raw = spark.createDataFrame([("f", 1, 1, 7, "4.0"), ("f", 2, 1, 7, "3.5"), ("f", 3, 1, 8, "bad"), ("f", 4, 1, 8, "2.0"), ("g", 5, 1, 7, " 1 ")],
                                "feed string, line_no long, userId long, movieId long, rating string")
    clean = clean_ratings(raw)
    clean.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(step in plan[plan.index("Exchange"):] for step in ("Aggregate", "Sort", "Window"))
    assert sorted((r.feed, r.movieId, r.rating, r.line_no) for r in clean.collect()) == [("f", 7, 4.0, 1), ("g", 7, 1.0, 5)]
