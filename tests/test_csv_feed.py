"""CSV feeds come in value by value, whatever the order of their columns."""

import csv

import pytest
from pyspark.sql import types as T

from cinesift.plans.cleaning_jobs import ingest_csv_catalog
from cinesift.sources.feeds import read_csv_feed
from cinesift.sources.schemas import RAW_SCHEMAS

#: Made-up field values that readers tend to change.
VALUES = ["plain", " outer  space ", "\ttab", "null", "NaN", "NA", "-", "0.10", "1e5", "a,b", 'say "hi"', '"', '""', '",', "back\\slash\\", '\\"', "\\n",
          "two\nlines", "two\r\nlines", "old\rline", "\nfirst", "last\n", "é 日本 👍 ​", " ", "#no comment", "'single'", "a;b|c", "x" * 200_000, "[{'id': 1, 'name': \"O'Neil\"}]"]


def write(path, columns, rows, **style):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator="\n", **style)
        out.writerow(columns)
        out.writerows(rows)


def test_every_value_comes_back(spark, tmp_path):
    schema = RAW_SCHEMAS["movie_catalog"]
    columns = schema.names
    rows = [[i, *[VALUES[(i * 7 + j) % len(VALUES)] if (i + j) % 5 else "" for j in range(18)]] for i in range(60)]
    write(tmp_path / "a.csv", columns, rows[:20])
    shuffled = [columns[(7 * k) % 19] for k in range(19)]
    order = [columns.index(c) for c in shuffled]
    write(tmp_path / "b.csv", [f'  "{c}" ' if k % 2 else f" {c}\t" for k, c in enumerate(shuffled)], [[r[k] for k in order] for r in rows[20:40]])
    write(tmp_path / "c.csv", [*columns[::-1], "further"], [[*r[::-1], "x"] for r in rows[40:]], quoting=csv.QUOTE_ALL)
    write(tmp_path / "d.csv", columns, [])
    out = ingest_csv_catalog(spark, str(tmp_path))
    assert out.schema == schema
    assert sorted(map(list, out.collect())) == [[r[0], *[v or None for v in r[1:]]] for r in rows]


def test_numbers_and_missing_columns(spark, tmp_path):
    write(tmp_path / "a.csv", ["n", "x"], [[" 7 ", "1.5"], ["seven", ""]])
    schema = T.StructType().add("x", "double").add("n", "long")
    assert sorted(map(tuple, read_csv_feed(spark, str(tmp_path), schema).collect()), key=str) == [(1.5, 7), (None, None)]
    with pytest.raises(ValueError, match="no column y"):
        read_csv_feed(spark, str(tmp_path), T.StructType().add("y", "string"))
