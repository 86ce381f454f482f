"""Genre lists of all feeds, and weekly trends, on small rows worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from cinesift.functions import literals
from cinesift.operators.activity import trending_titles
from cinesift.operators.cleaning import normalize_genre_lists


def test_a_literal_parses_in_full_or_not_at_all(spark):
    cases = {"[{'name': 'A'}]": ["A"], " [{'name': 'A]'}, {'name': \"B's [\"}] ": ["A]", "B's ["], "[]": [],
             "[{'name': 'A'}] junk": [], "{'name': 'A'}": [], "[{'name': 'A'}] []": [], "[{'name': 'A'}": [], "": [],
             "[{'id': 1, 'name': 'A', 'parts': [1, 2]}]": ["A"]}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", literals.names_of(F.col("t")).alias("n"))
    assert {r.t: r.n for r in rows.collect()} == cases


def test_genre_lists(spark):
    titles = spark.createDataFrame([(1, "Drama| War ||Drama"), (2, None), (3, "(no genres listed)"), (4, " "), (5, "A,B")],
                                   "movieId long, genres string")
    series = spark.createDataFrame([(1, "Comedy,\u00a0Sci-Fi|x, "), (2, None)], "anime_id long, genre string")
    catalog = spark.createDataFrame([(2, "7", "[{'id': 1, 'name': 'Late'}]"), (1, "7", "[{'id': 1, 'name': ' First '}]"),
                                     (3, "1997-08-20", "[]"), (4, "8", "broken")], "line_no long, id string, genres string")
    second = spark.createDataFrame([(1, 7, '[{"id": 5, "name": "Caf\\u00e9"}, {"id": 5, "name": "Caf\\u00e9"}]'), (2, 9, None)],
                                   "line_no long, id long, genres string")
    found = {(r.source, r.title_id): r.genres for r in normalize_genre_lists(titles, series, catalog, second).collect()}
    assert found == {
        ("movie_titles", 1): ["Drama", "War", "Drama"], ("movie_titles", 2): ["Unknown"], ("movie_titles", 3): ["Unknown"],
        ("movie_titles", 4): [], ("movie_titles", 5): ["A,B"],
        ("series_catalog", 1): ["Comedy", "Sci-Fi|x"], ("series_catalog", 2): [],
        ("movie_catalog", 7): [" First "], ("movie_catalog", 8): [],
        ("second_catalog", 7): ["Caf\u00e9", "Caf\u00e9"], ("second_catalog", 9): []}


def test_trending_titles_counts_viewers_per_week(spark):
    sunday, monday = "2025-03-09 23:59:59", "2025-03-10 00:00:00"
    rows = [("a", "1", sunday), ("a", "1", sunday), ("b", "2", sunday), ("c", "2", sunday),
            ("a", "3", monday), ("a", "10", monday), ("a", "03", monday), ("a", "Some title", monday), ("a", None, monday)]
    watches = spark.createDataFrame(rows, "user_id string, movie_id string, t string").withColumn(
        "watched_at", F.col("t").cast("timestamp"))
    catalog = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three"), (10, "Ten")], "item_id long, title string")
    found = [tuple(r) for r in trending_titles(watches, catalog).orderBy("week_start", "rank").collect()]
    first, second = dt.date(2025, 3, 3), dt.date(2025, 3, 10)
    assert found == [(first, 1, 2, "Two", 2, 2), (first, 2, 1, "One", 1, 2),
                     (second, 1, 3, "Three", 1, 1), (second, 2, 10, "Ten", 1, 1)]
    assert trending_titles(watches, catalog, 1).count() == 2
