"""Activity jobs: validation, history state, profiles and watchlists (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import activity as act
from cinesift.plans.context import context


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("valid_events", lambda: act.valid_events(ctx.feeds.activity_events))


def _epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("activity_epochs", lambda: act.history_epochs(_valid(spark, data_dir)))


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("history_state", lambda: act.history_state(None, _epochs(spark, data_dir)))


def validate_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject reasons for every distinct event; rejected events are quarantined."""
    ctx = context(spark, data_dir)
    checked = act.validate_activity(ctx.feeds.activity_events)
    ctx.store.get_or_build("quarantine_events", lambda: checked.filter(F.col("reject_reason").isNotNull()))
    return checked.select("event_id", "user_id", "op", "reject_reason")


def watch_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("watch_log", lambda: act.watch_history(_valid(spark, data_dir)))


def user_history_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _state(spark, data_dir)


def purge_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.purge_history(None, _epochs(spark, data_dir))


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("user_profiles", lambda: act.user_profiles(_valid(spark, data_dir)))


def recent_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.recent_history(_state(spark, data_dir))


def rated_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.rated_items(_state(spark, data_dir))


def user_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.user_stats(user_profiles_job(spark, data_dir), _state(spark, data_dir))


def watchlist_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return ctx.shared("watchlist", lambda: act.watchlist_state(_valid(spark, data_dir)))


def watchlist_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return act.watchlist_summary(watchlist_state_job(spark, data_dir), ctx.master())


def trending_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most watched titles of every week."""
    return act.trending_titles(watch_history_job(spark, data_dir), context(spark, data_dir).catalog())
