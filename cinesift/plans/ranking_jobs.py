"""Serving and evaluation jobs: lookups, top lists, recommendations, hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.draws import uniform
from cinesift.operators import collaborative as cf
from cinesift.operators import evaluation as ev
from cinesift.operators import ranking as rk
from cinesift.operators.common import top_n, with_stats
from cinesift.operators.factors import fit_factors
from cinesift.plans import model_jobs as mj
from cinesift.plans.activity_jobs import user_history_state_job
from cinesift.plans.content_jobs import neighbours
from cinesift.plans.context import Context, context

USER = ["feed", "userId"]


def _titles(ctx: Context) -> DataFrame:
    """Distinct non-null title texts sent with app events (the request batch)."""
    return ctx.feeds.activity_events.filter(F.col("title").isNotNull()).select("title").distinct()


def resolve_titles_job(spark: SparkSession, data_dir: str, fallback: bool = False) -> DataFrame:
    ctx = context(spark, data_dir)
    return rk.resolve_titles(_titles(ctx).withColumnRenamed("title", "request"), ctx.master(), fallback)


def search_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    return rk.search_titles(_titles(ctx).withColumnRenamed("title", "query"), ctx.master())


def top_titles_by_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    master = context(spark, data_dir).master()
    genres = master.select(F.explode("genre_list").alias("genre")).distinct()
    return rk.top_by_genre(master, genres)


def top_titles_explained_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.top_titles_explained(context(spark, data_dir).master())


def catalog_page_job(spark: SparkSession, data_dir: str, page: int = 1, per_page: int = 10) -> DataFrame:
    return rk.catalog_page(context(spark, data_dir).master(), page, per_page)


def _title_recs(ctx: Context, seeds: DataFrame) -> DataFrame:
    scores = mj.catalog_scores(ctx)
    return rk.recommend_by_title(seeds, ctx.master(), neighbours(ctx.spark, ctx.data_dir), scores)


def recommend_by_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    seeds = rk.resolve_titles(_titles(ctx).withColumnRenamed("title", "request"), ctx.master()) \
              .withColumnRenamed("request", "seed")
    recs = _title_recs(ctx, seeds)
    return ctx.shared("recommendations_by_title", lambda: recs)


def _user_recs(ctx: Context, users: DataFrame, n: int = 5, exclude_seen: bool = False) -> DataFrame:
    model = mj.factor_model(ctx)
    items = rk.item_signals(ctx.master(), mj.catalog_scores(ctx), ctx.links, model.items())
    seen = None
    if exclude_seen:
        movie_item = ctx.links.select("movieId", F.col("tmdbId").alias("item"))
        seen = ctx.ratings().join(movie_item, "movieId").select("feed", "userId", "item")
    ranked = cf.score_users_items(users, items, model.mu(), n, rank=100, mode="blend", seen=seen)
    out = rk.explain(ranked.select(*USER, F.col("rank").cast("int"), F.col("item").alias("item_id"),
                                   F.col("score").alias("blend_score")), ctx.master(), rk.USER_REASON)
    return out.select(*USER, "rank", "item_id", "blend_score", "title", "reason", "score")


def recommend_for_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    users = mj.factor_model(ctx).users()
    return ctx.shared("recommendations_for_users", lambda: _user_recs(ctx, users))


def app_user_ratings(history: DataFrame, users: DataFrame, links: DataFrame) -> DataFrame:
    """(feed, userId, movieId, rating) of what app users rated in the app.

    Only rows with a rating time count, as others hold votes on another scale.  ``users`` gives
    each user_id its number; titles without a link to a rated movie are left out.
    """
    movie = links.groupBy(F.col("tmdbId").cast("string").alias("movie_id")).agg(F.min("movieId").alias("movieId"))
    return (history.filter(F.col("rated_at").isNotNull()).join(movie, "movie_id").join(users, "user_id")
            .select("feed", "userId", "movieId", "rating"))


def _app_users(ctx: Context) -> DataFrame:
    """(user_id, feed, userId): every user with a history, numbered as users of a feed of their own."""
    history = user_history_state_job(ctx.spark, ctx.data_dir)
    return ctx.shared("app_users", lambda: history.select("user_id").distinct().select(
        "user_id", F.lit("app").alias("feed"), F.monotonically_increasing_id().alias("userId")))


def recommend_for_app_users_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The best titles for every app user that are not in the user's history.

    The rating model is fitted on all feeds and the app's own ratings together, so that what
    people do in the app shapes what they are offered.
    """
    ctx = context(spark, data_dir)
    history, users = user_history_state_job(spark, data_dir), _app_users(ctx)
    model = cf.FactorModel(ctx.shared("app_factor_model", lambda: fit_factors(
        ctx.ratings().unionByName(app_user_ratings(history, users, ctx.links))))).of_feed("app")
    scores = mj.catalog_scores(ctx)
    master = ctx.master().select("item_id", F.col("item_id").cast("string").alias("movie_id"), "title")
    seen = history.join(master, "movie_id").join(users, "user_id").select("feed", "userId", F.col("item_id").alias("item")).distinct()
    items = rk.item_signals(ctx.master(), scores, ctx.links, model.items())
    ranked = cf.score_users_items(users.join(model.users(), USER, "left"), items, model.mu(), n, rank=100, mode="blend", seen=seen)
    movie = ctx.links.groupBy(F.col("tmdbId").alias("item")).agg(F.min("movieId").alias("movieId"))
    predicted = cf.predict_ratings(ranked.join(movie, "item", "left"), model)
    return ctx.shared("recommendations_for_app_users", lambda: (
        predicted.join(users, USER).withColumnRenamed("item", "item_id").join(master.drop("movie_id"), "item_id").join(scores, "item_id")
        .select("user_id", F.col("rank").cast("int"), "item_id", "title", "weighted_score", "prediction", "ensemble_score",
                F.col("score").alias("blend_score"))))


def fuse_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fused lists for every rating user.

    The content list is the nearest items (cosine) of the user's best-rated
    title among those that have neighbours; the collaborative list is the user's factor-model top
    ten mapped to catalog ids; the ensemble score is the saved quality blend.
    """
    ctx = context(spark, data_dir)
    movie_item = ctx.links.select("movieId", F.col("tmdbId").alias("item_id"))
    nb = neighbours(spark, data_dir)
    rated = ctx.ratings().join(movie_item.join(nb, "item_id", "left_semi"), "movieId")
    fav = top_n(rated, USER, [F.col("rating").desc(), F.col("item_id").asc()], 1)
    content = (fav.select(F.concat_ws(":", "feed", F.col("userId").cast("string")).alias("request"),
                          F.col("item_id").alias("_seed"))
               .join(top_n(nb, ["item_id"], [F.col("similarity").desc(), F.col("other_id").asc()], 10)
                     .select(F.col("item_id").alias("_seed"), F.col("other_id").alias("item_id"),
                             F.col("similarity").alias("score")), "_seed")
               .drop("_seed"))
    collab = (mj.recommend_collaborative_job(spark, data_dir)
              .join(movie_item, "movieId")
              .select(F.concat_ws(":", "feed", F.col("userId").cast("string")).alias("request"), "item_id",
                      F.col("prediction").alias("score")))
    return rk.fuse_recommendations(content, collab, mj.catalog_scores(ctx))


def recommend_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every distinct (user_id, title) of watch events with a status per request."""
    ctx = context(spark, data_dir)
    watches = ctx.feeds.activity_events.filter(F.col("op") == "watch")
    req = rk.batch_requests(watches)
    out_cols = ["user_id", "title", "mode", "rank", "item_id", "blend_score"]
    # content requests
    content = req.filter(F.col("mode") == "content")
    resolved = rk.resolve_titles(content.select(F.col("title").alias("request")), ctx.master()) \
                 .withColumnRenamed("request", "seed")
    recs = _title_recs(ctx, resolved).select("seed", "rank", "item_id", "blend_score")
    served = content.join(recs, content["title"] == recs["seed"], "left").drop("seed")
    served = served.withColumn("mode", F.when(F.col("item_id").isNull(), F.lit("not_found"))
                               .otherwise(F.col("mode")))
    # collaborative requests: app users are not in the factor model, so all share
    # the unknown-user list (MF = mu), computed once
    mu_user = mj.factor_model(ctx).mu().select(F.lit("app").alias("feed"), F.lit(-1).cast("long").alias("userId"),
                                               F.lit(None).cast("double").alias("b_u"),
                                               F.lit(None).cast("array<double>").alias("p"))
    shared = _user_recs(ctx, mu_user).select("rank", "item_id", "blend_score")
    collab = req.filter(F.col("mode") == "collaborative").crossJoin(F.broadcast(shared))
    invalid = req.filter(F.col("mode") == "invalid").select(
        "user_id", "title", "mode", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("double").alias("blend_score"))
    results = served.select(*out_cols).unionByName(collab.select(*out_cols)).unionByName(invalid)
    return ctx.shared("recommendation_requests", lambda: results)


# --------------------------------------------------------------------------- evaluation
def movie_index(ctx: Context) -> DataFrame:
    return mj.id_index(ctx).filter(F.col("kind") == "item").select(F.col("id").alias("movieId"), "idx")


def candidates(ctx: Context) -> DataFrame:
    return ctx.shared("evaluation_candidates", lambda: ev.evaluation_candidates(
        mj.train_side(ctx), mj.test_side(ctx), movie_index(ctx), materialize=lambda df: df.checkpoint()))


def evaluation_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates(context(spark, data_dir))


def score_candidates(ctx: Context, cand: DataFrame, model: cf.FactorModel) -> DataFrame:
    """Add weighted, ensemble (5.5 when the movie has no catalog row) and MF signals."""
    movie_item = ctx.links.select("movieId", F.col("tmdbId").alias("item_id"))
    sc = mj.catalog_scores(ctx)
    mf = cf.predict_ratings(cand, model).withColumnRenamed("prediction", "mf")
    return (mf.join(movie_item, "movieId", "left").join(sc, "item_id", "left")
            .select(*USER, "movieId", "relevant",
                    F.coalesce("weighted_score", F.lit(5.5)).alias("weighted"),
                    F.coalesce("ensemble_score", F.lit(5.5)).alias("ensemble"), "mf"))


def hit_rate_sampled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = context(spark, data_dir)
    scored = score_candidates(ctx, candidates(ctx), mj.factor_model(ctx)) \
        .withColumn("blend", F.round(ev.blend_score(F.col("weighted"), F.col("mf"), F.col("ensemble")), 9))
    rate = ev.hit_rate(scored).withColumn("band", ev.hit_band(F.col("hit_rate")))
    return ctx.shared("hit_rate_sampled", lambda: rate.select("users", "hits", "hit_rate", "band"))


def hit_rate_unseen_job(spark: SparkSession, data_dir: str, pool: int | None = 500, k: int = 4) -> DataFrame:
    """Factor-model hit rate over each user's first ``pool`` unrated movies (index order)."""
    ctx = context(spark, data_dir)
    train, test = mj.train_side(ctx), mj.test_side(ctx)
    model = mj.factor_model(ctx)
    relevant = test.filter(F.col("rating") >= 3.5).select(*USER, "movieId").distinct()
    users = relevant.select(*USER).distinct().join(model.users(), USER, "left")
    idx = movie_index(ctx)
    items = idx.join(model.items(), "movieId", "left")
    seen = train.select(*USER, "movieId").join(users.select(*USER), USER, "left_semi").join(idx, "movieId")
    best = cf.pooled_top_k(users, items, seen, model.mu(), pool, k)
    hits = (best.join(relevant.withColumn("_rel", F.lit(1)), USER + ["movieId"], "left")
            .groupBy(*USER).agg(F.max(F.coalesce("_rel", F.lit(0))).alias("_hit")))
    totals = users.agg(F.count(F.lit(1)).alias("users"))
    out = with_stats(totals, hits.agg(F.coalesce(F.sum("_hit"), F.lit(0)).cast("long").alias("hits")))
    return out.select(F.lit(pool).cast("long").alias("pool"), "users", "hits",
                      (F.col("hits") / F.col("users")).alias("hit_rate"))


def tune_blend_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search of blend weights on a validation slice of the training side.

    Candidates are scored by a factor model that never saw the slice, and the
    reported test side is not touched.  Random and popularity rankings of the
    same candidates are published as baselines.
    """
    ctx = context(spark, data_dir)

    def build() -> DataFrame:
        train, held = mj.train_side(ctx), cf.held_slice()
        cand = ev.evaluation_candidates(train.filter(~held), train.filter(held), movie_index(ctx),
                                        materialize=lambda df: df.checkpoint())
        return score_candidates(ctx, cand, mj.tuning_model(ctx))

    scored = ctx.shared("tuning_scored_candidates", build)
    if not ctx.store.exists("tuning_baselines"):
        pop = ctx.ratings().groupBy("movieId").agg(F.count(F.lit(1)).alias("popularity"))
        base = scored.join(pop, "movieId", "left").withColumns({
            "random": uniform(42, "baseline", "feed", "userId", "movieId"),
            "popular": F.coalesce("popularity", F.lit(0)).cast("double")})
        ctx.store.publish("tuning_baselines", ev.hit_rate(base, "random").withColumn("baseline", F.lit("random"))
                          .unionByName(ev.hit_rate(base, "popular").withColumn("baseline", F.lit("popularity"))))
    return ev.tune_blend_weights(scored)
