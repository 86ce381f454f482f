"""Model jobs: rating split and samples, factor model, neighbours, tree models.

Fitted models are saved once per data folder (factor tables as Parquet,
the forest as a Spark ML pipeline, boosted trees as a one-row table) and loaded by every later job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import collaborative as cf
from cinesift.operators import quality as qm
from cinesift.operators import sampling as sp
from cinesift.operators.boosting import BoostedTrees
from cinesift.operators.common import with_stats
from cinesift.operators.factors import fit_factors
from cinesift.plans.context import Context, context

KEYS = ["feed", "userId", "movieId"]


# --------------------------------------------------------------------------- ratings split
def rating_split(ctx: Context) -> DataFrame:
    return ctx.shared("rating_split", lambda: sp.split_ratings(ctx.ratings()))


def train_side(ctx: Context) -> DataFrame:
    return rating_split(ctx).filter(F.col("side") == "train").drop("side")


def test_side(ctx: Context) -> DataFrame:
    return rating_split(ctx).filter(F.col("side") == "test").drop("side")


def split_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the clean ratings (both sides are published)."""
    ctx = context(spark, data_dir)
    ctx.store.get_or_build("ratings_train", lambda: train_side(ctx))
    ctx.store.get_or_build("ratings_test", lambda: test_side(ctx))
    return rating_split(ctx).select(*KEYS, "rating", "side")


def sample_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return sp.sample_rows(train_side(ctx)).select(*KEYS, "rating")


def sample_by_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return sp.sample_by_activity(train_side(ctx)).select(*KEYS, "rating")


def id_index(ctx: Context) -> DataFrame:
    return ctx.shared("id_index", lambda: sp.index_ids(ctx.clean_ratings()))


def index_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_index(context(spark, data_dir))


# --------------------------------------------------------------------------- factor model
def tuning_model(ctx: Context) -> cf.FactorModel:
    """The model to choose blend weights with, fitted without the ratings held back for that."""
    return cf.FactorModel(ctx.shared("factor_tuning_model", lambda: fit_factors(train_side(ctx).filter(~cf.held_slice()))))


def factor_model(ctx: Context) -> cf.FactorModel:
    """The model that predictions and recommendations use, fitted on every training rating."""
    return cf.FactorModel(ctx.shared("factor_model", lambda: fit_factors(train_side(ctx))))


def factor_predictions(ctx: Context) -> DataFrame:
    return ctx.shared("factor_predictions",
                      lambda: cf.predict_ratings(test_side(ctx), factor_model(ctx)))


def fit_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor model rows; the training RMSE is published beside them."""
    ctx = context(spark, data_dir)
    model = factor_model(ctx)
    if not ctx.store.exists("factor_training_report"):
        fitted = cf.predict_ratings(train_side(ctx), model)
        ctx.store.publish("factor_training_report", qm.regression_metrics(
            fitted.withColumn("model", F.lit("factors")), label="rating"))
    return model.rows.select("side", "feed", "id", "bias", F.col("factors").cast("array<double>").alias("factors"))


def predict_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_predictions(context(spark, data_dir)).select(*KEYS, "rating", "prediction")


def recommend_collaborative_job(spark: SparkSession, data_dir: str, n: int = 10,
                                exclude_seen: bool = False) -> DataFrame:
    ctx = context(spark, data_dir)
    model = factor_model(ctx)
    items = model.items().select(F.col("movieId").alias("item"), "b_i", "q")
    seen = ctx.ratings().select("feed", "userId", F.col("movieId").alias("item")) if exclude_seen else None
    ranked = cf.score_users_items(model.users(), items, model.mu(), n, rank=100, mode="mf", seen=seen)
    return ranked.select("feed", "userId", F.col("rank").cast("int"), F.col("item").alias("movieId"),
                         F.col("score").alias("prediction"))


def factor_holdout_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE, MAE and R^2 of the global mean, bias-only and factor models."""
    ctx = context(spark, data_dir)
    model = factor_model(ctx)
    test = test_side(ctx)
    preds = (with_stats(test, model.mu()).select(*KEYS, "rating", F.col("mu").alias("prediction"))
             .withColumn("model", F.lit("global_mean"))
             .unionByName(cf.bias_predictions(test, model).select(*KEYS, "rating", "prediction")
                          .withColumn("model", F.lit("biases")))
             .unionByName(factor_predictions(ctx).select(*KEYS, "rating", "prediction")
                          .withColumn("model", F.lit("factors"))))
    return ctx.shared("factor_holdout_metrics",
                      lambda: qm.regression_metrics(preds, label="rating")
                      .select("model", "n", "rmse", "mae", "r2"))


def neighbour_table(ctx: Context) -> DataFrame:
    return ctx.shared("item_neighbors", lambda: cf.item_neighbors(ctx.ratings()))


def item_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbour_table(context(spark, data_dir))


def knn_rating_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """kNN predictions for the held-out pairs from train-side co-rating neighbours."""
    ctx = context(spark, data_dir)
    train = train_side(ctx)
    nb = ctx.shared("item_neighbors_train", lambda: cf.item_neighbors(train))
    return cf.predict_knn(test_side(ctx), train, nb).select(*KEYS, "rating", "prediction")


# --------------------------------------------------------------------------- tree models
def quality_rows(ctx: Context) -> DataFrame:
    return ctx.shared("quality_features", lambda: qm.quality_features(ctx.master()))


def quality_split(ctx: Context) -> DataFrame:
    return ctx.shared("quality_split", lambda: sp.split_exact(quality_rows(ctx), "item_id"))


def _model_marker(kind: str) -> str:
    return f"models/{kind}/_DONE"


def fit_quality_models(ctx: Context, kinds=qm.MODELS) -> None:
    """Fit and save the missing tree models, concurrently.

    Each fit is a sequence of small Spark jobs over the catalog-sized
    feature table; running the three fits from separate threads lets their
    jobs share the executors instead of queueing one model after another.
    """
    import uuid
    from concurrent.futures import ThreadPoolExecutor

    missing = [k for k in kinds if not ctx.store.read_marker(_model_marker(k))]
    if not missing:
        return
    train = qm.spread(quality_split(ctx).filter(F.col("side") == "train")).persist()

    def stored(df: DataFrame) -> DataFrame:
        path = ctx.path("models", "training", uuid.uuid4().hex)
        df.write.parquet(path)
        return ctx.spark.read.schema(df.schema).parquet(path)

    def fit(kind: str) -> None:
        path = ctx.path("models", kind, f"v-{uuid.uuid4().hex[:12]}")
        if kind in qm.BOOSTING:
            qm.fit_boosted(train, kind, stored).save(ctx.spark, path)
        else:
            qm.fit_forest(train).write().save(path)
        ctx.store.write_marker(_model_marker(kind), path)

    with ThreadPoolExecutor(max_workers=len(missing)) as pool:
        for f in [pool.submit(fit, k) for k in missing]:
            f.result()
    train.unpersist()


def quality_model(ctx: Context, kind: str) -> PipelineModel | BoostedTrees:
    if not ctx.store.read_marker(_model_marker(kind)):
        fit_quality_models(ctx)
    return qm.load_model(ctx.spark, kind, ctx.store.read_marker(_model_marker(kind)))


def quality_predictions(ctx: Context, kind: str) -> DataFrame:
    def build():
        return qm.predict(quality_model(ctx, kind), quality_split(ctx))
    return ctx.shared(f"quality_pred_{kind}", build)


def _train_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    ctx = context(spark, data_dir)
    preds = quality_predictions(ctx, kind)
    ctx.store.get_or_build(f"quality_report_{kind}", lambda: qm.regression_metrics(
        preds.filter(F.col("side") == "test").withColumn("model", F.lit(kind))))
    return preds.select("item_id", "side", "label", "prediction")


def quality_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rows(context(spark, data_dir))


def split_quality_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_split(context(spark, data_dir)).select("item_id", "side")


def train_quality_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_job(spark, data_dir, "forest")


def train_quality_boosted_deep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_job(spark, data_dir, "boosted_deep")


def train_quality_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_job(spark, data_dir, "boosted")


def blended(ctx: Context) -> DataFrame:
    return ctx.shared("quality_blend", lambda: qm.blend(*[quality_predictions(ctx, k) for k in qm.MODELS]))


def blend_quality_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return blended(context(spark, data_dir))


def catalog_scores(ctx: Context) -> DataFrame:
    """(item_id, weighted_score, ensemble_score) for every master item, saved for ranking."""
    def build():
        rows = quality_rows(ctx)
        preds = [qm.predict(quality_model(ctx, k), rows) for k in qm.MODELS]
        ens = qm.blend(*preds).select("item_id", F.col("blend").alias("ensemble_score"))
        return ctx.master().select("item_id", "weighted_score").join(ens, "item_id", "left")
    return ctx.shared("catalog_scores", build)


def score_catalog_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_scores(context(spark, data_dir))


def forest_feature_importances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    pairs = qm.feature_importances(quality_model(ctx, "forest"))
    df = spark.createDataFrame(pairs, "feature string, importance double")
    from cinesift.operators.common import top_n
    return top_n(df, [], [F.col("importance").desc(), F.col("feature").asc()], len(pairs)) \
        .select(F.col("rank").cast("int"), "feature", "importance")


def quality_holdout_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    b = blended(ctx)
    split = quality_split(ctx)
    mean = split.filter(F.col("side") == "train").agg(F.avg("label").alias("_mean"))
    test = split.filter(F.col("side") == "test").select("item_id", "label")
    rows = with_stats(test, mean).join(b, "item_id")
    long = rows.select("label", F.explode(F.array(
        *[F.struct(F.lit(m).alias("model"), F.col(c).alias("prediction"))
          for m, c in [("mean", "_mean"), ("forest", "forest"), ("boosted_deep", "boosted_deep"),
                       ("boosted", "boosted"), ("blend", "blend")]])).alias("p")) \
        .select("label", "p.model", "p.prediction")
    return ctx.shared("quality_holdout_metrics",
                      lambda: qm.regression_metrics(long).select("model", "n", "rmse", "mae", "r2"))
