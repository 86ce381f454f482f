"""Boosted trees against leaf values worked out by hand, and on odd rows."""

import uuid

import pytest

from cinesift.functions.draws import drawn_number, uniform
from cinesift.operators.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from cinesift.operators.quality import spread

SCHEMA = "id long, a double, b double, label double"


@pytest.fixture
def stored(tmp_path):
    def store(df):
        path = str(tmp_path / uuid.uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return store


def test_leaf_values_carry_both_penalties(spark, stored):
    # Labels 0 and 10 by feature a; the mean is 4, and no row is held back or left out.
    rows = [(i, 0.0 if i < 6 else 1.0, float(i % 3), 0.0 if i < 6 else 10.0) for i in range(10)]
    settings = BoostingSettings(rounds=1, depth=1, learning_rate=0.5, row_share=1.0, feature_share=1.0, l1=2.0, l2=4.0, held_back=0.0)
    model = fit_boosted_trees(spark.createDataFrame(rows, SCHEMA), "id", ["a", "b"], "label", settings, stored)
    found = {r["a"]: r["prediction"] for r in model.transform(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Gradient sums -24 over 6 rows and 24 over 4, moved towards zero by 2.
    assert found == {0.0: pytest.approx(4 - 0.5 * 22 / 10), 1.0: pytest.approx(4 + 0.5 * 22 / 8)}


def test_saved_model_predicts_the_same_and_odd_rows_are_taken(spark, stored, tmp_path):
    rows = [(i, None if i % 10 == 0 else float(i % 7), float("nan") if i % 11 == 0 else float(i), None if i % 13 == 0 else float(i % 7 > 3))
            for i in range(300)]
    df = spark.createDataFrame(rows + rows[:5], SCHEMA)
    model = fit_boosted_trees(df, "id", ["a", "b"], "label", BoostingSettings(rounds=3, depth=2, learning_rate=0.5), stored)
    model.save(spark, str(tmp_path / "model"))
    again = BoostedTrees.load(spark, str(tmp_path / "model"))
    first, second = ({(r["id"]): r["prediction"] for r in m.transform(df).collect()} for m in (model, again))
    assert first == second and None not in first.values()
    assert first[5] > 0.7 > 0.3 > first[8]


def test_rows_are_stored_once_and_not_for_every_round(spark, stored):
    tables = []

    def counted(df):
        tables.append(df)
        return stored(df)

    # More rounds than are kept apart from the gradients, so that they are brought up to date in between.
    rows = [(i, float(i % 7), float(i % 5), float(i % 7 > 3) + i % 5) for i in range(200)]
    settings = BoostingSettings(rounds=23, depth=2, learning_rate=0.3, patience=23)
    df = spark.createDataFrame(rows, SCHEMA)
    model = fit_boosted_trees(df, "id", ["a", "b"], "label", settings, counted)
    assert len(tables) == 1 and len(model.trees) > 20
    assert all(abs(r["prediction"] - r["label"]) < 0.05 for r in model.transform(df).collect())


def test_numbers_drawn_in_tasks_are_those_of_the_column(spark):
    df = spark.range(50).select("id", uniform(7, "round-3", "id").alias("u"))
    assert all(drawn_number(7, "round-3", str(r["id"])) == r["u"] for r in df.collect())


def test_more_training_rows_go_to_more_tasks(spark):
    assert [spread(spark.range(n).coalesce(1), 100).rdd.getNumPartitions() for n in (0, 100, 1000)] == [1, 1, 10]


def test_empty_table_gives_a_model_that_predicts_zero(spark, stored):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit_boosted_trees(empty, "id", ["a", "b"], "label", BoostingSettings(), stored)
    one = spark.createDataFrame([(1, 1.0, None, None)], SCHEMA)
    assert [r["prediction"] for r in model.transform(one).collect()] == [0.0]
