"""Title lookup on small catalogs made for these tests."""

from cinesift.operators import ranking


def test_short_requests_fall_back_to_the_first_title_that_holds_them(spark):
    master = spark.createDataFrame([(1, "Up", 1), (2, "Area X", 2), (3, "X-ray", 3), (4, None, 0)],
                                   "item_id long, title string, src_order long")
    requests = spark.createDataFrame([("x",), (" R ",), ("up",), ("ray",), ("q",), (" ",)], "request string")
    found = {r["request"]: r["item_id"] for r in ranking.resolve_titles(requests, master, fallback=True).collect()}
    assert found == {"x": 2, " R ": 2, "up": 1, "ray": 3, "q": None, " ": 1}
    searched = ranking.search_titles(requests.withColumnRenamed("request", "query"), master).collect()
    assert {(r["query"], r["item_id"]) for r in searched} == {("up", 1), ("ray", 3)}
