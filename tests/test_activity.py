"""Activity folds against a sequential fold that applies one event at a time."""

import datetime as dt

import pandas as pd
import pytest

from cinesift.operators import activity as act
from cinesift.plans import activity_jobs as aj

T0 = dt.datetime(2025, 1, 1)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def sequential_fold(events: pd.DataFrame):
    """Apply events one by one, as the app does; returns history, purges, lists."""
    ev = events.drop_duplicates("event_id")
    ev = ev.sort_values(["ts", "event_id"])
    history, purges, lists, profiles = {}, [], {}, {}
    for e in ev.itertuples(index=False):
        reason = None
        user = e.user_id
        if user is None or str(user).strip() == "":
            reason = "missing_user"
        elif e.op not in act.OPS:
            reason = "unknown_op"
        elif e.op in act.MOVIE_OPS and (e.movie_id is None or str(e.movie_id).strip() == ""):
            reason = "missing_movie"
        elif e.op == "rate" and (e.rating is None or pd.isna(e.rating)):
            reason = "missing_rating"
        elif e.op == "rate" and not (0.5 <= e.rating <= 5.0):
            reason = "rating_out_of_range"
        if reason:
            continue
        rows = history.setdefault(user, [])
        if e.op == "purge":
            purges.append((e.event_id, len(rows)))
            history[user] = []
        elif e.op == "watch":
            rows.append(dict(row_id=e.event_id, movie_id=e.movie_id, title=e.title,
                             rating=None if pd.isna(e.rating) else e.rating, watched_at=e.ts, rated_at=None))
            n, last = profiles.get(user, (0, None))
            profiles[user] = (n + 1, e.ts if last is None or e.ts > last else last)
        elif e.op == "rate":
            hit = next((r for r in rows if r["movie_id"] == e.movie_id), None)
            if hit is None:
                rows.append(dict(row_id=e.event_id, movie_id=e.movie_id, title=None, rating=e.rating,
                                 watched_at=None, rated_at=e.ts))
            else:
                hit["rating"], hit["rated_at"] = e.rating, e.ts
        elif e.op == "add_pick":
            lst = lists.setdefault(user, [])
            if e.movie_id not in [m for m, _ in lst]:
                lst.append((e.movie_id, e.ts))
        elif e.op == "remove_pick":
            lists[user] = [(m, t) for m, t in lists.get(user, []) if m != e.movie_id]
        elif e.op == "clear_picks":
            lists[user] = []
    return history, dict(purges), lists, profiles


def _events(spark, rows):
    schema = "event_id long, ts timestamp, user_id string, op string, movie_id string, title string, rating double"
    return spark.createDataFrame(rows, schema)


def test_documented_sequence(spark):
    # made-up events for the test: one user watching, rating, purging
    rows = [(1, _t(1), "u", "watch", "A", "Alpha", None), (2, _t(2), "u", "watch", "A", "Alpha", None),
            (3, _t(3), "u", "rate", "A", None, 4.0), (4, _t(4), "u", "rate", "B", None, 3.0),
            (5, _t(5), "u", "rate", "A", None, 6.0)]
    valid = act.valid_events(_events(spark, rows))
    state = act.history_state(valid).orderBy("row_id").collect()
    assert [(r.row_id, r.rating) for r in state] == [(1, 4.0), (2, None), (4, 3.0)]
    assert act.user_profiles(valid).collect()[0].total_watched == 2
    rows += [(6, _t(6), "u", "purge", None, None, None), (7, _t(7), "u", "watch", "C", None, None)]
    valid = act.valid_events(_events(spark, rows))
    assert [r.row_id for r in act.history_state(valid).collect()] == [7]
    assert act.purge_history(valid).collect()[0].deleted == 3
    assert act.user_profiles(valid).collect()[0].total_watched == 3


def test_watchlist_sequence(spark):
    rows = [(1, _t(1), "u", "add_pick", "A", None, None), (2, _t(2), "u", "add_pick", "B", None, None),
            (3, _t(3), "u", "add_pick", "A", None, None), (4, _t(4), "u", "remove_pick", "A", None, None),
            (5, _t(5), "u", "add_pick", "A", None, None)]
    wl = act.watchlist_state(act.valid_events(_events(spark, rows))).orderBy("position").collect()
    assert [r.movie_id for r in wl] == ["B", "A"]
    rows += [(6, _t(6), "u", "clear_picks", None, None, None), (7, _t(7), "u", "add_pick", "C", None, None)]
    wl = act.watchlist_state(act.valid_events(_events(spark, rows))).collect()
    assert [r.movie_id for r in wl] == ["C"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fold_matches_sequential(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{data_dir}/activity_events.parquet").toPandas()
    raw["ts"] = pd.to_datetime(raw["ts"]).dt.tz_localize(None) if raw["ts"].dt.tz is not None else raw["ts"]
    raw = raw.astype(object).where(raw.notna(), None)
    history, purges, lists, profiles = sequential_fold(raw)

    state = aj.user_history_state_job(spark, data_dir).toPandas()
    got = {(r.user_id, r.row_id): (r.movie_id, r.title, None if pd.isna(r.rating) else r.rating,
                                   None if pd.isna(r.rated_at) else pd.Timestamp(r.rated_at))
           for r in state.itertuples()}
    want = {(u, r["row_id"]): (r["movie_id"], r["title"], r["rating"],
                               None if r["rated_at"] is None else pd.Timestamp(r["rated_at"]))
            for u, rows in history.items() for r in rows}
    assert got == want

    got_p = {r.event_id: r.deleted for r in aj.purge_history_job(spark, data_dir).collect()}
    assert got_p == purges

    wl = aj.watchlist_state_job(spark, data_dir).toPandas()
    got_l = {u: list(g.sort_values("position")["movie_id"]) for u, g in wl.groupby("user_id")}
    want_l = {u: [m for m, _ in lst] for u, lst in lists.items() if lst}
    assert got_l == want_l

    prof = {r.user_id: r.total_watched for r in aj.user_profiles_job(spark, data_dir).collect()}
    assert prof == {u: n for u, (n, _) in profiles.items()}
