"""App activity: validation, viewing history, purges, profiles and watchlists.

The app mutates one record per call; here the calls are an event table
``(event_id, ts, user_id, op, movie_id, title, rating)`` and every state is a
fold over it in ``(ts, event_id)`` order, written with aggregations instead
of a per-user loop:

* a purge empties the user's history, so every history row belongs to the
  *epoch* between two purges; an event's epoch is the number of the user's
  purges before it;
* a rate lands on the earliest row of its (user, movie) pair in its epoch,
  which is the row created by the pair's first watch-or-rate event there;
* a watchlist entry survives when an add follows the pair's last remove and
  the user's last clear.

Epochs come from a two-level running count (per-day bucket totals, then a
window inside each user-day), so one very active account is split over many
tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.numbers import display_round
from cinesift.functions.text import is_blank
from cinesift.operators.common import top_n

OPS = ("watch", "rate", "add_pick", "remove_pick", "clear_picks", "purge")
MOVIE_OPS = ("watch", "rate", "add_pick", "remove_pick")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id (replayed deliveries are exact copies)."""
    return events.dropDuplicates(["event_id"])


def reject_reason(user_id: Column, op: Column, movie_id: Column, rating: Column) -> Column:
    """First failing check of an event, NULL when it is valid."""
    return (F.when(is_blank(user_id), F.lit("missing_user"))
            .when(op.isNull() | ~op.isin(*OPS), F.lit("unknown_op"))
            .when(op.isin(*MOVIE_OPS) & is_blank(movie_id), F.lit("missing_movie"))
            .when((op == "rate") & rating.isNull(), F.lit("missing_rating"))
            .when((op == "rate") & ((rating < 0.5) | (rating > 5.0) | F.isnan(rating)),
                  F.lit("rating_out_of_range")))


def validate_activity(events: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Every event with its reject reason (NULL when valid)."""
    src = dedup_events(events) if deduplicate else events
    return src.withColumn("reject_reason", reject_reason(F.col("user_id"), F.col("op"),
                                                          F.col("movie_id"), F.col("rating")))


def valid_events(events: DataFrame) -> DataFrame:
    return validate_activity(events).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def _pos() -> Column:
    return F.struct("ts", "event_id")


def watch_history(valid: DataFrame) -> DataFrame:
    """Append-only log: one row per valid watch, repeats kept."""
    return valid.filter(F.col("op") == "watch").select(
        "event_id", "user_id", "movie_id", "title", "rating", F.col("ts").alias("watched_at"))


def with_epochs(valid: DataFrame, bucket: str = "day") -> DataFrame:
    """Add ``epoch``: the number of the user's purges strictly before each event.

    Two-level prefix count: purge totals per (user, day) and a running sum
    over the user's days give the purges before the day; a window inside
    the (user, day) adds those earlier that day.
    """
    ev = valid.withColumn("_bucket", F.date_trunc(bucket, "ts")) \
              .withColumn("_is_purge", (F.col("op") == "purge").cast("long"))
    per_bucket = ev.groupBy("user_id", "_bucket").agg(F.sum("_is_purge").alias("_bucket_purges"))
    before = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("user_id", "_bucket",
                               F.coalesce(F.sum("_bucket_purges").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("user_id", "_bucket").orderBy("ts", "event_id") \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_within", F.sum("_is_purge").over(within))
    out = ev.join(prefix, ["user_id", "_bucket"])
    return out.withColumn("epoch", (F.col("_before") + F.col("_within") - F.col("_is_purge")).cast("long")) \
              .drop("_bucket", "_is_purge", "_before", "_within")


def _history_rows(epoched: DataFrame) -> DataFrame:
    """Every history row ever created, with the epoch it lives in.

    Watches create one row each.  A (user, epoch, movie) pair whose first
    watch-or-rate event is a rate creates one more row (no title, no watch
    time).  The pair's first row carries the last rate of the epoch.
    """
    acts = epoched.filter(F.col("op").isin("watch", "rate"))
    is_rate = F.col("op") == "rate"
    pairs = acts.groupBy("user_id", "epoch", "movie_id").agg(
        F.min(F.struct("ts", "event_id", "op")).alias("_first"),
        F.max_by(F.struct(F.col("rating").alias("r"), F.col("ts").alias("t")),
                 F.when(is_rate, _pos())).alias("_last_rate"))
    watches = acts.filter(~is_rate).select(
        F.col("event_id").alias("row_id"), "user_id", "epoch", "movie_id", "title", "rating",
        F.col("ts").alias("watched_at"))
    inserted = pairs.filter(F.col("_first.op") == "rate").select(
        F.col("_first.event_id").alias("row_id"), "user_id", "epoch", "movie_id",
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("timestamp").alias("watched_at"))
    rows = watches.unionByName(inserted)
    first_ids = pairs.select("user_id", "epoch", "movie_id", F.col("_first.event_id").alias("_first_id"),
                             "_last_rate")
    joined = rows.join(first_ids, ["user_id", "epoch", "movie_id"], "left")
    rated = (F.col("row_id") == F.col("_first_id")) & F.col("_last_rate").isNotNull()
    return joined.select(
        "row_id", "user_id", "epoch", "movie_id", "title",
        F.when(rated, F.col("_last_rate.r")).otherwise(F.col("rating")).alias("rating"),
        "watched_at",
        F.when(rated, F.col("_last_rate.t")).otherwise(F.lit(None).cast("timestamp")).alias("rated_at"))


def history_epochs(valid: DataFrame) -> DataFrame:
    """Watch, rate and purge events tagged with their purge epoch."""
    return with_epochs(valid.filter(F.col("op").isin("watch", "rate", "purge")))


def history_state(valid: DataFrame, epoched: DataFrame | None = None) -> DataFrame:
    """Viewing history after the last event: rows of each user's last epoch.

    ``epoched`` (from :func:`history_epochs`) may be passed when it is
    already materialised, so the events are not re-read and re-tagged.
    """
    epoched = epoched if epoched is not None else history_epochs(valid)
    rows = _history_rows(epoched)
    last = epoched.groupBy("user_id").agg(
        F.sum((F.col("op") == "purge").cast("long")).alias("_purges"))
    current = rows.join(last, "user_id").filter(F.col("epoch") == F.col("_purges"))
    return current.select("row_id", "user_id", "movie_id", "title", "rating", "watched_at", "rated_at")


def purge_history(valid: DataFrame, epoched: DataFrame | None = None) -> DataFrame:
    """For every valid purge, the number of history rows it deleted."""
    epoched = epoched if epoched is not None else history_epochs(valid)
    created = _history_rows(epoched).groupBy("user_id", "epoch").agg(F.count(F.lit(1)).alias("deleted"))
    purges = epoched.filter(F.col("op") == "purge").select("event_id", "user_id", "ts", "epoch")
    return (purges.join(created, ["user_id", "epoch"], "left")
            .select("event_id", "user_id", "ts", F.coalesce("deleted", F.lit(0).cast("long")).alias("deleted")))


def user_profiles(valid: DataFrame) -> DataFrame:
    """Lifetime watch count and last watch time per user."""
    return (valid.filter(F.col("op") == "watch").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_watched"), F.max("ts").alias("last_active")))


def recent_history(state: DataFrame, n: int = 20) -> DataFrame:
    """Latest rows per user by watch time; rating-only rows last."""
    ranked = top_n(state, ["user_id"], [F.col("watched_at").desc_nulls_last(), F.col("row_id").desc()], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "row_id", "movie_id", "title", "rating",
                         "watched_at")


def rank_newest_first(df: DataFrame, key: str, time_col: str, tie_col: str, bucket: str = "day") -> DataFrame:
    """Add ``rank``: 1-based position per ``key`` by ``time_col`` descending (nulls last), ties by ``tie_col``.

    Two-level numbering so one very active key is not ranked in one task:
    row counts per (key, day) and a prefix over the key's days give each
    day's offset; a window inside each (key, day) numbers its rows.
    """
    # rows without a time share one bucket that sorts after every real day
    b = F.coalesce(F.date_trunc(bucket, time_col), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    tagged = df.withColumn("_day", b)
    sizes = tagged.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(key).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_day", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(key, "_day").orderBy(F.col(time_col).desc_nulls_last(), F.col(tie_col).desc())
    numbered = tagged.withColumn("_r", F.row_number().over(inner))
    return (numbered.join(offsets, [key, "_day"])
            .withColumn("rank", (F.col("_offset") + F.col("_r")).cast("int"))
            .drop("_day", "_r", "_offset"))


def rated_items(state: DataFrame) -> DataFrame:
    """Rows with a rating, newest rating first, ranked per user."""
    ranked = rank_newest_first(state.filter(F.col("rating").isNotNull()), "user_id", "rated_at", "row_id")
    return ranked.select("user_id", "rank", "row_id", "movie_id", "rating", "rated_at")


def user_stats(profiles: DataFrame, state: DataFrame) -> DataFrame:
    """Profile plus the number of history rows carrying a rating."""
    rated = state.groupBy("user_id").agg(F.count("rating").alias("total_rated"))
    return (profiles.join(rated, "user_id", "left")
            .select("user_id", "total_watched", "last_active",
                    F.coalesce("total_rated", F.lit(0).cast("long")).alias("total_rated")))


def watchlist_state(valid: DataFrame) -> DataFrame:
    """Current watchlist per user in insertion order.

    A movie is listed when an add follows both its last remove and the
    user's last clear; it sits where the first such add put it.
    """
    picks = valid.filter(F.col("op").isin("add_pick", "remove_pick", "clear_picks"))
    clears = (picks.filter(F.col("op") == "clear_picks").groupBy("user_id")
              .agg(F.max(_pos()).alias("_clear")))
    removes = (picks.filter(F.col("op") == "remove_pick").groupBy("user_id", "movie_id")
               .agg(F.max(_pos()).alias("_remove")))
    adds = picks.filter(F.col("op") == "add_pick").select("user_id", "movie_id", "ts", "event_id")
    live = (adds.join(clears, "user_id", "left").join(removes, ["user_id", "movie_id"], "left")
            .filter((F.col("_clear").isNull() | (_pos() > F.col("_clear")))
                    & (F.col("_remove").isNull() | (_pos() > F.col("_remove")))))
    firsts = live.groupBy("user_id", "movie_id").agg(F.min(_pos()).alias("_added"))
    w = Window.partitionBy("user_id").orderBy("_added")
    return firsts.select("user_id", F.row_number().over(w).cast("int").alias("position"), "movie_id",
                         F.col("_added.ts").alias("added_at"))


def watchlist_summary(watchlist: DataFrame, master: DataFrame) -> DataFrame:
    """Per user: list length, mean vote average (unmatched = 0), top genre."""
    items = master.select(F.col("item_id").cast("string").alias("movie_id"), "vote_average", "genre_list")
    matched = watchlist.join(items, "movie_id", "left")
    base = matched.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        display_round(F.avg(F.coalesce("vote_average", F.lit(0.0))), 1).alias("mean_score"))
    genres = matched.select("user_id", "position", F.posexplode_outer("genre_list").alias("gpos", "genre")) \
                    .filter(F.col("genre").isNotNull())
    per_genre = genres.groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("position", "gpos")).alias("_seen"))
    best = per_genre.groupBy("user_id").agg(
        F.max_by("genre", F.struct(F.col("n"), (-F.col("_seen.position")).alias("p"),
                                   (-F.col("_seen.gpos")).alias("g"))).alias("top_genre"))
    return base.join(best, "user_id", "left").select("user_id", "n_items", "mean_score", "top_genre")


def trending_titles(watches: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """For each week from Monday 00:00 UTC, the ``n`` catalog titles with the most viewers.

    A late event counts in the week it was watched in.  Watches are first
    counted per user, so a title that everyone watches is spread over tasks.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("watched_at") / 86400).cast("int"))
    per_user = (watches.groupBy(F.trunc(day, "week").alias("week_start"), "movie_id", "user_id")
                .agg(F.count(F.lit(1)).alias("watches")))
    per_title = per_user.groupBy("week_start", "movie_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("watches").alias("watches"))
    items = catalog.select("item_id", F.col("item_id").cast("string").alias("movie_id"), "title")
    ranked = top_n(per_title.join(items, "movie_id"), ["week_start"], [F.desc("viewers"), "item_id"], n)
    return ranked.select("week_start", "rank", "item_id", "title", "viewers", "watches")
