"""Exploratory catalog statistics and data audits."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import analytics as an
from cinesift.plans.context import context
from cinesift.sources.feeds import feed_path
from cinesift.sources.schemas import FEED_NAMES


def ratings_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.ratings_summary(context(spark, data_dir).ratings())


def catalog_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.catalog_histograms(context(spark, data_dir).master())


def items_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.items_per_year(context(spark, data_dir).master())


def top_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_genres(context(spark, data_dir).master())


def top_directors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_values(context(spark, data_dir).master(), "director")


def top_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_values(context(spark, data_dir).master(), "original_language", out="language")


def genre_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.genre_scores(context(spark, data_dir).master())


def decade_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.decade_engagement(context(spark, data_dir).master())


def score_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.score_density(context(spark, data_dir).master())


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.profile_table(context(spark, data_dir).feeds.movie_ratings)


def dataset_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    tables = {}
    for name in FEED_NAMES:
        try:
            # as stored, not as declared: the inventory shows what was delivered
            tables[name] = spark.read.parquet(feed_path(data_dir, name))
        except AnalysisException:  # a missing feed is reported, not fatal
            tables[name] = None
    return an.dataset_inventory(spark, tables)


def eda_charts(master: DataFrame) -> dict[str, DataFrame]:
    """The data behind the twelve exploratory charts."""
    hist = an.catalog_histograms(master)
    charts = {f"hist_{m}": hist.filter(F.col("measure") == m)
              for m in an.HISTOGRAM_MEASURE_NAMES}
    charts.update({
        "items_per_year": an.items_per_year(master),
        "top_genres": an.top_genres(master),
        "top_directors": an.top_values(master, "director"),
        "genre_scores": an.genre_scores(master),
        "score_density": an.score_density(master),
        "top_languages": an.top_values(master, "original_language", out="language"),
        "decade_engagement": an.decade_engagement(master),
    })
    return charts


def catalog_eda_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every chart table of the exploratory report; return (chart, rows)."""
    ctx = context(spark, data_dir)
    master = ctx.master()
    rows = []
    for name, df in eda_charts(master).items():
        published = ctx.store.publish(f"eda_{name}", df)
        rows.append(published.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("chart"), "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
