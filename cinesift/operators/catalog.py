"""The master catalog: one row per title with statistics, codes and content text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.numbers import display_round
from cinesift.operators.cleaning import clean_credits
from cinesift.operators.common import empty_strings

MASTER_COLUMNS = ("item_id", "title", "overview", "genres", "genre_list", "original_language",
                  "popularity", "year", "runtime", "vote_average", "vote_count", "weighted_score",
                  "budget", "revenue", "cast_list", "director", "keyword_list", "avg_rating",
                  "rating_count", "rating_std", "genre_encoded", "language_encoded", "soup",
                  "one_line")

UPDATE_FIELDS = ("title", "genres", "overview", "vote_average", "vote_count", "popularity")


def map_item_ids(ratings: DataFrame, links: DataFrame, unmatched: str = "drop") -> DataFrame:
    """Translate rating-space ``movieId`` to catalog ``item_id`` through the links.

    ``unmatched='drop'`` keeps only linked ratings (inner join); ``'keep'``
    keeps the rest with a null ``item_id``.  The links table is catalog-sized,
    so Spark broadcasts it when its size estimate is under the threshold.
    """
    how = "inner" if unmatched == "drop" else "left"
    ids = links.select("movieId", F.col("tmdbId").alias("item_id"))
    return ratings.join(ids, "movieId", how)


def item_rating_stats(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Mean, count and sample deviation of ratings per catalog item."""
    mapped = map_item_ids(ratings, links)
    return mapped.groupBy("item_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("rating_count"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("rating_std"))


def attach_rating_stats(items: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join of rating statistics; a missing mean takes the vote average."""
    joined = items.join(stats, "item_id", "left")
    return joined.withColumns({
        "avg_rating": F.coalesce("avg_rating", "vote_average"),
        "rating_count": F.coalesce("rating_count", F.lit(0).cast("long")),
        "rating_std": F.coalesce(F.when(F.isnan("rating_std"), None).otherwise(F.col("rating_std")), F.lit(0.0)),
    })


def label_values(catalog: DataFrame) -> DataFrame:
    """(item_id, genre value, language value) used for label coding."""
    return catalog.select(
        "item_id",
        F.coalesce(F.try_element_at("genres_list", F.lit(1)), F.lit("Unknown")).alias("genre_value"),
        F.coalesce("original_language", F.lit("unknown")).alias("language_value"))


def encode_labels(catalog: DataFrame) -> DataFrame:
    """Zero-based codes of first genres and languages in code-point order."""
    values = label_values(catalog)
    pairs = (values.select(F.lit("genre").alias("attribute"), F.col("genre_value").alias("value"))
             .unionByName(values.select(F.lit("language").alias("attribute"),
                                        F.col("language_value").alias("value")))
             .distinct())
    w = Window.partitionBy("attribute").orderBy("value")
    return pairs.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def apply_label_codes(items: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach ``genre_encoded`` and ``language_encoded`` from a code table."""
    values = label_values(items.withColumnRenamed("genre_list", "genres_list")
                          if "genres_list" not in items.columns else items)
    g = codes.filter("attribute = 'genre'").select(F.col("value").alias("genre_value"),
                                                    F.col("code").alias("genre_encoded"))
    lang = codes.filter("attribute = 'language'").select(F.col("value").alias("language_value"),
                                                          F.col("code").alias("language_encoded"))
    coded = (values.join(F.broadcast(g), "genre_value", "left")
             .join(F.broadcast(lang), "language_value", "left")
             .select("item_id", "genre_encoded", "language_encoded"))
    return items.join(coded, "item_id", "left")


SOUP_PRESETS = ("plain", "weighted", "capped")


def soup_text(genres: Column, keywords: Column, cast: Column, director: Column,
              overview: Column, preset: str = "plain") -> Column:
    """One content text from list and text fields, joined by single spaces.

    ``plain``: genres, keywords, 5 cast, director, overview.  ``weighted``:
    genres x4, keywords x3, director x3, 3 cast, overview.  ``capped``:
    genres, 10 keywords, 5 cast, director, overview.
    """
    def words(arr: Column, limit: int | None = None) -> Column:
        arr = F.coalesce(arr, empty_strings())
        return F.array_join(F.slice(arr, 1, limit) if limit else arr, " ")

    director = F.coalesce(director, F.lit("Unknown"))
    overview = F.coalesce(overview, F.lit(""))
    g = words(genres)
    if preset == "plain":
        parts = [g, words(keywords), words(cast, 5), director, overview]
    elif preset == "weighted":
        k = words(keywords)
        parts = [g] * 4 + [k] * 3 + [director] * 3 + [words(cast, 3), overview]
    elif preset == "capped":
        parts = [g, words(keywords, 10), words(cast, 5), director, overview]
    else:
        raise ValueError(f"unknown soup preset {preset!r}")
    return F.array_join(F.filter(F.array(*parts), lambda p: p != F.lit("")), " ")


def build_soup(master: DataFrame, presets=SOUP_PRESETS) -> DataFrame:
    """(item_id, preset, soup) for each master item and preset."""
    cols = [F.struct(F.lit(p).alias("preset"),
                     soup_text(F.col("genre_list"), F.col("keyword_list"), F.col("cast_list"),
                               F.col("director"), F.col("overview"), p).alias("soup"))
            for p in presets]
    return master.select("item_id", F.explode(F.array(*cols)).alias("s")).select("item_id", "s.preset", "s.soup")


def build_master(catalog: DataFrame, credits: DataFrame, keywords: DataFrame, stats: DataFrame,
                 codes: DataFrame, cast_limit: int = 5) -> DataFrame:
    """One row per clean catalog item with credits, keywords, statistics and codes.

    Inputs are already one row per key (the cleaning keeps the first row), so
    no join multiplies rows.  ``src_order`` (the catalog line) is kept for
    "first in catalog order" rules.
    """
    cred = credits.select("item_id", F.slice("cast_list", 1, cast_limit).alias("cast_list"), "director")
    kw = keywords.select("item_id", "keyword_list")
    joined = (catalog.join(cred, "item_id", "left").join(kw, "item_id", "left")
              .withColumns({"cast_list": F.coalesce("cast_list", empty_strings()),
                            "director": F.coalesce("director", F.lit("Unknown")),
                            "keyword_list": F.coalesce("keyword_list", empty_strings())}))
    joined = attach_rating_stats(joined, stats)
    joined = apply_label_codes(joined, codes)
    soup = soup_text(F.col("genres_list"), F.col("keyword_list"), F.col("cast_list"),
                     F.col("director"), F.col("overview"))
    return joined.select(
        "item_id", "title", "overview", F.col("genres_str").alias("genres"),
        F.col("genres_list").alias("genre_list"), "original_language", "popularity", "year",
        "runtime", "vote_average", "vote_count", "weighted_score", "budget", "revenue",
        "cast_list", "director", "keyword_list", "avg_rating", "rating_count", "rating_std",
        "genre_encoded", "language_encoded", soup.alias("soup"), "one_line", "src_order")


def refresh_cast(master: DataFrame, credits_raw: DataFrame, cast_limit: int = 5) -> DataFrame:
    """Replace cast lists from the credits feed and rebuild the content text."""
    fresh = clean_credits(credits_raw).select(
        "item_id", F.slice("cast_list", 1, cast_limit).alias("new_cast"))
    out = (master.join(fresh, "item_id", "left")
           .withColumn("cast_list", F.coalesce("new_cast", empty_strings())).drop("new_cast"))
    return out.withColumn("soup", soup_text(F.col("genre_list"), F.col("keyword_list"),
                                            F.col("cast_list"), F.col("director"), F.col("overview")))


def item_details(master: DataFrame) -> DataFrame:
    """Display view: cut lists, rounded scores, missing numbers shown as 0."""
    return master.select(
        "item_id", "title", "overview", "director",
        F.col("genre_list").alias("genres"),
        F.slice("cast_list", 1, 5).alias("cast"),
        F.slice("keyword_list", 1, 10).alias("keywords"),
        display_round(F.col("vote_average"), 1).alias("vote_average"),
        display_round(F.col("weighted_score"), 2).alias("weighted_score"),
        display_round(F.col("popularity"), 2).alias("popularity"),
        F.coalesce("year", F.lit(0)).cast("int").alias("year"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("runtime", "budget", "revenue")])


def upsert_catalog(current: DataFrame, updates: DataFrame, fields=UPDATE_FIELDS) -> DataFrame:
    """Merge field-wise updates into the movie list.

    Each field ends as the value of its last supplying update in (ts,
    update_id) order, else its current value.  Repeated deliveries of an
    update carry the same (ts, update_id) and value, so they cannot change a
    ``max_by`` -- the merge is idempotent without a separate dedup pass.
    """
    order = F.struct("ts", "update_id")
    aggs = [F.max_by(F.struct(F.col(f).alias("v")),
                     F.when(F.array_contains("supplied", F.lit(f)), order)).alias(f"_u_{f}")
            for f in fields]
    latest = updates.groupBy("movieId").agg(*aggs, F.max("ts").alias("updated_at"))
    base = current.select("movieId", *[F.col(f) if f in current.columns else F.lit(None).alias(f)
                                       for f in fields])
    merged = base.join(latest, "movieId", "full_outer")
    types = {"title": "string", "genres": "string", "overview": "string",
             "vote_average": "double", "vote_count": "double", "popularity": "double"}
    out = [F.when(F.col(f"_u_{f}").isNotNull(), F.col(f"_u_{f}.v"))
           .otherwise(F.col(f)).cast(types.get(f, "string")).alias(f) for f in fields]
    return merged.select("movieId", *out, "updated_at")
