from cinesift.operators.cleaning import clean_secondary_catalog


def test_second_catalog(spark):
    # Made-up rows with the faults that the feed has.
    columns = ("line_no long, id long, title string, overview string, original_language string, status string, release_date string, "
               "runtime string, popularity string, budget string, revenue string, vote_average string, vote_count string, "
               "genres string, keywords string, production_companies string")
    names = '[{"id": 1, "name": "Caf\\u00e9 \\"Z\\""}, {"id": 2, "name": "B"}, {"id": 3, "name": "C"}]'
    rows = [(1, 7, "A", None, "en", None, " 2001-02-03 ", "90.0", "1e1", "unknown", "5", "x", None, names, "not available", names),
            (2, 7, None, "text", "en", "Released", "2001-02-31", None, "NaN", None, None, "7.5", "3", "[]", None, names + " junk"),
            (3, 8, "C", "", "fr", "Released", "1", "0.0", None, "2", None, None, None, None, "[]", None)]
    a, b, c = clean_secondary_catalog(spark.createDataFrame(rows, columns)).orderBy("line_no").collect()
    assert (a.overview, a.year, a.runtime, a.popularity, a.budget, a.revenue, a.vote_average) == ("No description.", 2001, 90, 10, 0, 5, None)
    assert a.genres_list == ['Caf\u00e9 "Z"', "B", "C"] and a.companies == ['Caf\u00e9 "Z"', "B"] and a.keyword_list == []
    assert (b.year, b.runtime, b.popularity, b.companies, b.overview) == (0, 45, None, [], "text")
    assert (c.year, c.runtime, c.overview, c.genres_list) == (0, 0, "No description.", [])
