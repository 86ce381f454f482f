from cinesift.operators.cleaning import clean_credits


def test_each_credit_list_is_parsed_once(spark, capsys):
    """Parsing takes most of the time; all columns come from one result."""
    # made-up credits; the second row's cast is broken text
    raw = spark.createDataFrame([(1, 1, "[{'name': 'A', 'character': 'x'}, {'name': 'B'}]", "[{'name': 'C', 'job': 'Director'}]"),
                                 (2, 2, "[{'name': ", None)], "id long, line_no long, cast string, crew string")
    clean = clean_credits(raw)
    clean.explain()
    assert capsys.readouterr().out.count("from_json") == 2
    assert [tuple(r) for r in clean.orderBy("item_id").collect()] == [
        (1, ["A", "B"], ["x"], "C", "Unknown", "Unknown", False), (2, [], [], "Unknown", "Unknown", "Unknown", True)]
