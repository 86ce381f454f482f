"""Cleaning jobs: raw feeds in, typed clean tables out (each also published)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import cleaning as cl
from cinesift.plans.context import context
from cinesift.session import join_path, work_root
from cinesift.sources.feeds import read_csv_feed
from cinesift.sources.schemas import RAW_SCHEMAS
from cinesift.sources.sinks import TableStore


def _keep_raw_copy(ctx, name: str) -> None:
    """Save the feed unchanged beside the clean tables (once per input version)."""
    ctx.store.get_or_build(f"raw_{name}", lambda: getattr(ctx.feeds, name))


def _second_catalog(ctx) -> DataFrame:
    return ctx.shared("raw_second_catalog", lambda: ctx.spark.read.parquet(f"{ctx.data_dir}/second_catalog.parquet"))


def ingest_rating_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the three movie rating feeds into one (feed, userId, movieId) table.

    Also saves the raw copy and a per-feed report of rows before and after.
    """
    ctx = context(spark, data_dir)
    _keep_raw_copy(ctx, "movie_ratings")
    clean = ctx.clean_ratings()
    if not ctx.store.exists("ingest_report"):
        before = ctx.feeds.movie_ratings.groupBy("feed").agg(F.count(F.lit(1)).alias("rows_before"))
        after = clean.groupBy("feed").agg(F.count(F.lit(1)).alias("rows_after"))
        ctx.store.publish("ingest_report", before.join(after, "feed", "full_outer"))
    return clean.select("feed", "userId", "movieId", "rating")


def clean_series_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    _keep_raw_copy(ctx, "series_ratings")
    return ctx.shared("clean_series_ratings", lambda: cl.clean_series_ratings(ctx.feeds.series_ratings)) \
        .select("user_id", "anime_id", "rating")


def clean_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    _keep_raw_copy(ctx, "movie_catalog")
    return ctx.catalog().drop("src_order")


def clean_credits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    credits = ctx.credits()
    if not ctx.store.exists("credits_parse_report"):
        ctx.store.publish("credits_parse_report", credits.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("literal_failed").alias("failed_literals")))
    return credits.drop("literal_failed")


def clean_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).keywords()


def clean_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    _keep_raw_copy(ctx, "movie_links")
    return ctx.shared("clean_links", lambda: ctx.links)


def clean_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("clean_titles", lambda: cl.clean_titles(ctx.feeds.movie_titles))


def clean_user_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("clean_user_tags", lambda: cl.clean_user_tags(ctx.feeds.user_tags))


def filter_tag_relevance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("tag_relevance", lambda: cl.filter_tag_relevance(ctx.feeds.tag_scores))


def clean_series_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("clean_series_catalog", lambda: cl.clean_series_catalog(ctx.feeds.series_catalog))


def union_ratings_first_wins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (userId, movieId) across feeds; the earliest feed wins."""
    ctx = context(spark, data_dir)
    return ctx.shared("ratings_first_wins", lambda: cl.union_ratings(ctx.ratings(), "first_wins")) \
        .select("userId", "movieId", "rating", "feed")


def clean_secondary_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the second supplier's catalog; also saves the feed unchanged."""
    ctx = context(spark, data_dir)
    return ctx.shared("clean_secondary_catalog", lambda: cl.clean_secondary_catalog(_second_catalog(ctx)))


def normalize_genre_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One genre list for each title of every feed."""
    ctx = context(spark, data_dir)
    return ctx.shared("genre_lists", lambda: cl.normalize_genre_lists(
        ctx.feeds.movie_titles, ctx.feeds.series_catalog, ctx.feeds.movie_catalog, _second_catalog(ctx)))


def ingest_csv_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The raw catalog table from CSV files under ``path``, published beside them for later builds."""
    store = TableStore(spark, join_path(work_root(spark), "cinesift", "deliveries", hashlib.sha1(path.encode()).hexdigest()[:16]))
    return store.publish("movie_catalog", read_csv_feed(spark, path, RAW_SCHEMAS["movie_catalog"]))
