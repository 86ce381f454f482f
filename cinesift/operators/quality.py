"""Title-quality models: features, exact split, three tree models and the blend.

Three models predict the weighted score from ten numeric catalog attributes:

* forest (Spark ML): 200 trees, depth 10, at least 2 rows per leaf, all features
  per split (regression forests consider every feature), seed 42.  Spark has
  no "minimum rows to split"; the leaf minimum of 2 already forbids splits
  of fewer than 4 rows.
* regularised boosting: at most 200 rounds, depth 6, row and feature sampling
  0.8, leaf penalties L1 0.1 and L2 1.
* boosting: at most 150 rounds, depth 5, row sampling 0.8, at least 5 rows to split.

Both boosted models learn at a rate of 0.05 (see ``cinesift.operators.boosting``).
Their leaves hold at least 20 rows, and rounds end when a held-back part of the
training rows is no longer predicted better, as catalog attributes say little about a score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.boosting import BoostedTrees, BoostingSettings, fit_boosted_trees
from cinesift.operators.common import with_stats

FEATURES = ("budget", "revenue", "runtime", "popularity", "rating_count", "rating_std", "avg_rating",
            "genre_encoded", "language_encoded", "year")
MODELS = ("forest", "boosted_deep", "boosted")
BLEND_WEIGHTS = {"forest": 0.40, "boosted_deep": 0.35, "boosted": 0.25}
UNKNOWN_SCORE = 5.5
BOOSTING = {
    "boosted_deep": BoostingSettings(rounds=200, depth=6, l1=0.1, l2=1.0, rows_per_leaf=20),
    "boosted": BoostingSettings(rounds=150, depth=5, feature_share=1.0, rows_to_split=5, rows_per_leaf=20),
}
MAX_MEMORY_MB = 1024  # histogram memory per pass; more tree nodes are split per pass


def quality_features(master: DataFrame, label: str = "weighted_score") -> DataFrame:
    """(item_id, ten features as doubles with nulls -> 0, label with nulls -> mean)."""
    if label in FEATURES:
        raise ValueError("the label cannot be a feature")
    mean = master.agg(F.avg(label).alias("_mean"))
    rows = with_stats(master, mean)
    return rows.select("item_id",
                       *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES],
                       F.coalesce(F.col(label).cast("double"), F.col("_mean")).alias("label"))


def spread(train: DataFrame, partition_rows: int = 100_000) -> DataFrame:
    """Training rows in partitions of about ``partition_rows``, so that more tasks fit a larger catalog.

    Catalog rows are small, and a table of many would otherwise be read by a single task.  Each
    task of a forest's fit holds sums for all open nodes, so partitions are not made smaller than that.
    """
    return train.repartition(max(1, -(-train.count() // partition_rows)))


def fit_forest(train: DataFrame, seed: int = 42) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestRegressor(numTrees=200, maxDepth=10, minInstancesPerNode=2, featureSubsetStrategy="all",
                                   subsamplingRate=1.0, bootstrap=True, maxMemoryInMB=MAX_MEMORY_MB, cacheNodeIds=True,
                                   seed=seed, featuresCol="features", labelCol="label")
    return Pipeline(stages=[assembler, forest]).fit(train)


def fit_boosted(train: DataFrame, kind: str, stored: Callable[[DataFrame], DataFrame]) -> BoostedTrees:
    """One of the ``BOOSTING`` models; ``stored`` writes a table and reads it back."""
    return fit_boosted_trees(train, "item_id", FEATURES, "label", BOOSTING[kind], stored)


def load_model(spark: SparkSession, kind: str, path: str) -> PipelineModel | BoostedTrees:
    return BoostedTrees.load(spark, path) if kind in BOOSTING else PipelineModel.load(path)


def predict(model: PipelineModel | BoostedTrees, rows: DataFrame, out: str = "prediction") -> DataFrame:
    scored = model.transform(rows)
    return scored.drop("features").withColumnRenamed("prediction", out) if out != "prediction" \
        else scored.drop("features")


def blend(forest: DataFrame, deep: DataFrame, boosted: DataFrame,
          weights: dict[str, float] = BLEND_WEIGHTS) -> DataFrame:
    """(item_id, forest, boosted_deep, boosted, blend) from three prediction tables."""
    f = forest.select("item_id", F.col("prediction").alias("forest"))
    d = deep.select("item_id", F.col("prediction").alias("boosted_deep"))
    b = boosted.select("item_id", F.col("prediction").alias("boosted"))
    j = f.join(d, "item_id").join(b, "item_id")
    return j.withColumn("blend", weights["forest"] * F.col("forest") + weights["boosted_deep"] * F.col("boosted_deep")
                        + weights["boosted"] * F.col("boosted"))


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) of a fitted tree pipeline (a ten-entry vector)."""
    imp = model.stages[-1].featureImportances.toArray()
    return list(zip(FEATURES, [float(x) for x in imp]))


def regression_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: str = "model") -> DataFrame:
    """n, RMSE, MAE and R^2 = 1 - SSE/SST per ``by`` group, in one aggregation."""
    e = F.col(label) - F.col(prediction)
    return predictions.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (1 - F.sum(e * e) / (F.var_pop(label) * F.count(F.lit(1)))).alias("r2"))
