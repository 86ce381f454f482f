"""Master-table jobs: statistics, label codes, content text, details, updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import catalog as cat
from cinesift.operators import cleaning as cl
from cinesift.plans.context import context


def build_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table, with its narrow id/title export and label code tables."""
    ctx = context(spark, data_dir)
    master = ctx.master()
    ctx.store.get_or_build("master_titles", lambda: master.select("item_id", "title"))
    return master.select(*cat.MASTER_COLUMNS)


def item_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).rating_stats()


def encode_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).label_codes()


def build_soup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.build_soup(context(spark, data_dir).master())


def refresh_cast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill cast lists from the credits feed and republish the master.

    The refresh is idempotent: rebuilding from the same credits gives the
    same table, so later readers of the master see identical rows.
    """
    ctx = context(spark, data_dir)
    refreshed = cat.refresh_cast(ctx.master(), ctx.feeds.movie_credits).persist()
    published = ctx.store.publish("master", refreshed)
    refreshed.unpersist()
    return published.select("item_id", "cast_list", "soup")


def score_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.score_tiers(context(spark, data_dir).catalog())


def item_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.item_details(context(spark, data_dir).master())


def upsert_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalog update feed to the movie list and publish the result."""
    ctx = context(spark, data_dir)
    merged = cat.upsert_catalog(ctx.feeds.movie_titles, ctx.feeds.catalog_updates)
    return ctx.shared("movies_updated", lambda: merged)
