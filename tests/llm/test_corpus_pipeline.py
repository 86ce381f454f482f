"""The whole corpus pipeline and its stages on small tables made for this test."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, near_key string, ids string, leak_key int"  # the last three clash with names used inside


def sentence(rng, size):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: clean, abusive, near copies, a shared passage, a benchmark item, null, empty and repeated ones."""
    rng, root = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    clean = [(i, sentence(rng, 90)) for i in range(120)]
    abuse = [(200 + i, f"{sentence(rng, 30)} you wretched vermin {sentence(rng, 30)} vermin") for i in range(60)]
    item, passage = sentence(rng, 40), sentence(rng, 70)
    special = [(300, clean[0][1]), (301, clean[1][1] + " more"), (302, f"{sentence(rng, 40)} {item}"), (303, None), (304, ""),
               (305, f"{sentence(rng, 40)}\n{passage}"), (306, f"{sentence(rng, 40)}\n{passage}"), (306, clean[2][1]), (None, sentence(rng, 50)),
               (307, sentence(rng, 30_000))]
    rows = [(i, t, "en", "n", "i", 1) for i, t in [*clean, *abuse, *special]]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i, _ in [*clean, *abuse]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_pipeline_keeps_what_is_clean(spark, folder):
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {i for i in out if i is not None and 200 <= i < 300}  # abusive ones go
    assert {300, 301, 302}.isdisjoint(out)  # two near copies and one with a benchmark item
    assert set(range(120)) | {303, 304, 305, 307, None} <= set(out)
    assert "\n" in out[305]["text"] and out[306]["text"] is not None and "\n" not in out[306]["text"]
    assert all(r["restored"] for r in out.values()) and len(out[307]["ids"]) > 30_000 and len(out[303]["ids"]) == 2


def test_stages_of_empty_tables_return_the_columns_of_documents(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, documents.where(F.lit(False)), folder)
        assert out.count() == 0
        assert name == "encoding" or out.columns == documents.columns
