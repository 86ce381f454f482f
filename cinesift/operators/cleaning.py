"""Cleaning of the raw feeds into typed tables.

Every rule keeps the feeds' own notion of "first": the row with the lowest
``line_no`` in its delivered file.  Deduplication is an aggregation over the
key (``min_by(value, line_no)``) or a ranking of which each task passes on
only its own first rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions import literals, text
from cinesift.functions.numbers import PLAIN_DECIMAL, parse_number, whole_number
from cinesift.operators.common import empty_strings, keep_first, with_stats

CATALOG_NUMBERS = ("budget", "revenue", "runtime", "popularity", "vote_average", "vote_count")
FEED_ORDER = ("feed_a", "feed_b", "feed_c")


# --------------------------------------------------------------------------- headers
def conform_columns(df: DataFrame, rename: dict[str, str] | None = None,
                    drop: Sequence[str] = (), lower: bool = False) -> DataFrame:
    """Strip spaces and quotes from headers, optionally lower-case, rename, drop."""
    cleaned = []
    for name in df.columns:
        new = name.strip().strip('"').strip("'").strip()
        cleaned.append(new.lower() if lower else new)
    out = df.toDF(*cleaned)
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    present = [c for c in drop if c in out.columns]
    return out.drop(*present) if present else out


def coerce_and_impute(df: DataFrame, rules: dict[str, object], stats_from: DataFrame | None = None) -> DataFrame:
    """Parse numeric text; fill nulls with a constant, ``'mean'`` or ``'median'``.

    Means and medians are exact and come from ``stats_from`` (default: ``df``
    itself after parsing) in one aggregate row that is broadcast to the rows.
    """
    parsed = df.withColumns({c: parse_number(F.col(c).cast("string")) for c in rules})
    source = stats_from if stats_from is not None else parsed
    aggs = []
    for c, rule in rules.items():
        if rule == "mean":
            aggs.append(F.avg(c).alias(f"_fill_{c}"))
        elif rule == "median":
            aggs.append(F.median(c).alias(f"_fill_{c}"))
    out = parsed
    if aggs:
        out = with_stats(parsed, source.agg(*aggs))
    fills = {}
    for c, rule in rules.items():
        fill = F.col(f"_fill_{c}") if rule in ("mean", "median") else F.lit(rule).cast("double")
        fills[c] = F.coalesce(F.col(c), fill)
    out = out.withColumns(fills)
    return out.drop(*[f"_fill_{c}" for c, r in rules.items() if r in ("mean", "median")])


# --------------------------------------------------------------------------- catalog
def weighted_score(items: DataFrame, quantile: float = 0.70, votes: str = "vote_count",
                   average: str = "vote_average", out: str = "weighted_score") -> DataFrame:
    """Bayesian quality score ``v/(v+m)*R + m/(v+m)*C``.

    ``C`` is the mean vote average and ``m`` the exact (linearly interpolated)
    ``quantile`` of the vote counts over the given rows.
    """
    stats = items.agg(F.avg(average).alias("_C"), F.percentile(votes, quantile).alias("_m"))
    v, r, m, c = F.col(votes), F.col(average), F.col("_m"), F.col("_C")
    score = v / (v + m) * r + m / (v + m) * c
    return with_stats(items, stats).withColumn(out, score).drop("_C", "_m")


def clean_catalog(raw: DataFrame, min_votes: float = 20, quantile: float = 0.70,
                  companies: int = 2) -> DataFrame:
    """Typed, released, sufficiently voted catalog rows with a weighted score.

    Steps, in order: numeric ids and first row per id; numeric coercion with
    fills whose statistics see every step-1 row; released titles; parsed
    genres, companies, year and summary line; no null title or overview and
    at least ``min_votes`` votes; weighted score over the survivors.
    ``src_order`` keeps the row's ``line_no`` for "first in catalog" rules.
    """
    ids = raw.withColumn("item_id", whole_number(F.col("id"))).filter(F.col("item_id").isNotNull())
    first = keep_first(ids, ["item_id"], ["line_no"])
    typed = coerce_and_impute(first, {"budget": 0.0, "revenue": 0.0, "vote_count": 0.0,
                                      "runtime": "median", "popularity": "median",
                                      "vote_average": "mean"})
    typed = typed.withColumn("original_language", F.coalesce("original_language", F.lit("en")))
    released = typed.filter(F.col("status") == "Released")
    genres_list = literals.names_of(F.col("genres"))
    shaped = released.select(
        "item_id", "title", "overview",
        text.first_sentence(F.col("overview")).alias("one_line"),
        genres_list.alias("genres_list"),
        F.array_join(genres_list, "|").alias("genres_str"),
        literals.names_of(F.col("production_companies"), limit=companies).alias("companies"),
        "original_language",
        F.coalesce(F.year(F.try_to_date(F.col("release_date"), "yyyy-MM-dd")), F.lit(0)).alias("year"),
        *CATALOG_NUMBERS[2:4], *CATALOG_NUMBERS[:2], "vote_average", "vote_count",
        F.col("line_no").alias("src_order"),
    )
    kept = shaped.filter(F.col("title").isNotNull() & F.col("overview").isNotNull()
                         & (F.col("vote_count") >= min_votes))
    scored = weighted_score(kept, quantile)
    return scored.select("item_id", "title", "overview", "one_line", "genres_list", "genres_str",
                         "companies", "original_language", "year", "runtime", "popularity",
                         "budget", "revenue", "vote_average", "vote_count", "weighted_score",
                         "src_order")


def score_tiers(catalog: DataFrame) -> DataFrame:
    """Quality tier by vote average and a half-star rating out of five."""
    va = F.col("vote_average")
    tier = F.when(va >= 7.5, "high").when((va >= 6.5) | va.isNull(), "mid").otherwise("low")
    stars = F.floor(F.least(F.lit(5.0), va / 2) * 2) / 2
    return catalog.select("item_id", tier.alias("tier"), stars.cast("double").alias("stars"))


# --------------------------------------------------------------------------- side feeds
def clean_credits(raw: DataFrame, cast_limit: int = 5, character_limit: int = 3) -> DataFrame:
    """First cast names, characters, and director/producer/writer per catalog id."""
    # Lists are parsed in a step of their own, as every column below would parse them again.
    first = keep_first(raw, ["id"], ["line_no"]).select(
        "id", *[x for c in ("cast", "crew") for x in (literals.parse_records(F.col(c)).alias(c), F.col(c).isNotNull().alias(f"_has_{c}"))])
    crew, cast = (F.coalesce(c, F.array()) for c in ("crew", "cast"))

    def first_with_job(job: str) -> Column:
        hit = F.filter(crew, lambda r: r["job"] == F.lit(job))
        return F.coalesce(F.try_element_at(hit, F.lit(1))["name"], F.lit("Unknown"))

    return first.select(
        F.col("id").alias("item_id"),
        F.coalesce(F.slice(literals.field_values(cast, "name"), 1, cast_limit), empty_strings()).alias("cast_list"),
        F.coalesce(literals.field_values(F.slice(cast, 1, character_limit), "character"), empty_strings()).alias("characters"),
        first_with_job("Director").alias("director"),
        first_with_job("Producer").alias("producer"),
        first_with_job("Screenplay").alias("writer"),
        ((F.col("_has_cast") & F.col("cast").isNull()) | (F.col("_has_crew") & F.col("crew").isNull())).alias("literal_failed"),
    )


def clean_keywords(raw: DataFrame) -> DataFrame:
    """Ordered keyword names per catalog id (bad literals give an empty list)."""
    first = keep_first(raw, ["id"], ["line_no"])
    return first.select(F.col("id").alias("item_id"),
                        literals.names_of(F.col("keywords")).alias("keyword_list"))


def clean_links(raw: DataFrame) -> DataFrame:
    """Id map rows with all three ids present."""
    return raw.dropna(how="any", subset=["movieId", "imdbId", "tmdbId"]).select(
        F.col("movieId").cast("long"), F.col("imdbId").cast("long"), F.col("tmdbId").cast("long"))


def clean_titles(raw: DataFrame) -> DataFrame:
    """Titled movies; missing genres become ``Unknown``."""
    genres = F.when(F.col("genres").isNull() | (F.col("genres") == "(no genres listed)"),
                    F.lit("Unknown")).otherwise(F.col("genres"))
    return raw.filter(F.col("title").isNotNull()).select("movieId", "title", genres.alias("genres"))


def clean_user_tags(raw: DataFrame) -> DataFrame:
    """Complete tagging rows with tags lower-cased and edge-trimmed (no dedup)."""
    return (raw.drop("timestamp").dropna(subset=["userId", "movieId", "tag"])
            .select("userId", "movieId", text.match_key(F.col("tag")).alias("tag")))


def filter_tag_relevance(raw: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Genome rows with relevance strictly above ``threshold``."""
    return (raw.dropna(subset=["movieId", "tagId", "relevance"])
            .filter(F.col("relevance") > threshold)
            .select("movieId", "tagId", "relevance"))


def clean_series_catalog(raw: DataFrame) -> DataFrame:
    """Named series; bad rating, members and episode counts become 0."""
    episodes = F.coalesce(F.when(F.trim("episodes").rlike(r"^\d+$"), F.trim("episodes").cast("long")), F.lit(0).cast("long"))
    return raw.filter(F.col("name").isNotNull()).select(
        "anime_id", "name", "genre", "type", episodes.alias("episodes"),
        F.coalesce(F.col("rating").cast("double"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("members").cast("long"), F.lit(0).cast("long")).alias("members"))


def clean_chart_feed(raw: DataFrame, critic_fill: str | float = "median") -> DataFrame:
    """Top-chart feed: conformed headers, ``1,234`` votes, ``142 min`` runtimes."""
    df = conform_columns(raw, rename={"Series_Title": "title", "Released_Year": "year",
                                      "Runtime": "runtime", "Genre": "genre",
                                      "IMDB_Rating": "rating", "Overview": "overview",
                                      "Meta_score": "meta_score", "Director": "director",
                                      "No_of_Votes": "votes"},
                         drop=["Poster_Link", "Certificate", "Gross"])
    df = df.withColumns({
        "votes": F.coalesce(parse_number(F.regexp_replace("votes", ",", "")), F.lit(0.0)),
        "runtime": F.coalesce(parse_number(F.regexp_replace("runtime", r"(?i)\s*min\s*$", "")), F.lit(0.0)),
        "rating": F.coalesce(parse_number(F.col("rating")), F.lit(0.0)),
        "year": F.coalesce(whole_number(F.col("year")), F.lit(0).cast("long")),
    })
    return coerce_and_impute(df, {"meta_score": critic_fill})


# --------------------------------------------------------------------------- ratings
def _missing_rating(rating: Column) -> Column:
    t = F.trim(rating)
    return rating.isNull() | (t == "") | (F.lower(t) == "nan")


def clean_ratings(raw: DataFrame, keys: Sequence[str] = ("feed", "userId", "movieId")) -> DataFrame:
    """Numeric ratings, first row per key, parsed after deduplication.

    Missing ratings (null, empty, NaN) and rows without ids are dropped first;
    then the first row per key is kept; only then are non-numeric ratings
    dropped, so a key whose first row is ``'bad'`` disappears even if a later
    row is valid.  Invalid text is carried as NaN until then.  Nearly every row
    has a key of its own, so rows are dealt by key first: combining them where they
    are read would only hold all rows of a large file split in memory.
    """
    keys = list(keys)
    present = raw.filter(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("line_no").isNotNull()
                         & ~_missing_rating(F.col("rating")))
    t = F.trim("rating")
    value = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double")).otherwise(F.lit(float("nan")))
    # Sorting starts with the key's last column, which tells more rows apart than the feed.
    firsts = keep_first(present.select(*keys, value.alias("rating"), "line_no").repartition(*keys), keys[::-1], ["line_no"])
    return firsts.filter(~F.isnan("rating"))


def clean_series_ratings(raw: DataFrame, sentinel: int = -1) -> DataFrame:
    """Series ratings without the watched-not-rated sentinel, first row per pair."""
    kept = raw.filter(F.col("rating") != sentinel).dropna(subset=["line_no", "user_id", "anime_id", "rating"])
    return (kept.groupBy("user_id", "anime_id")
            .agg(F.min_by(F.col("rating").cast("double"), "line_no").alias("rating")))


def union_ratings(feeds: DataFrame, mode: str = "first_wins", order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Combine clean ratings of several feeds.

    ``append``: every row; ``by_feed``: users keyed by (feed, userId);
    ``first_wins``: one row per (userId, movieId) from the earliest feed in
    ``order``; ``distinct``: distinct (userId, movieId, rating) rows.
    """
    if mode in ("append", "by_feed"):
        return feeds.select("feed", "userId", "movieId", "rating")
    if mode == "distinct":
        return feeds.select("userId", "movieId", "rating").distinct()
    if mode != "first_wins":
        raise ValueError(f"unknown union mode {mode!r}")
    # feeds that are not in the order come after those that are, by name
    listed = F.array_position(F.array(*[F.lit(f) for f in order]), F.col("feed"))
    place = F.struct(listed == 0, listed, "feed")
    return feeds.groupBy("userId", "movieId").agg(F.min_by("rating", place).alias("rating"), F.min_by("feed", place).alias("feed"))


def clean_secondary_catalog(raw: DataFrame) -> DataFrame:
    """Second supplier's catalog, one row for each delivered row.

    Lists come as JSON text; null or broken text gives an empty list.  Missing
    money is 0, a missing runtime the median of those present.
    """
    def tidy(name: str):
        return F.regexp_replace(name, r"^\s+|\s+$", "")

    def number(name: str):
        value = F.when(tidy(name).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), tidy(name).cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    date = F.when(tidy("release_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(tidy("release_date"), F.lit("yyyy-MM-dd")))
    median = raw.agg(F.percentile(number("runtime"), F.lit(0.5))).first()[0]
    return raw.select(
        "line_no", F.col("id").alias("item_id"), "title",
        F.when(F.length("overview") > 0, F.col("overview")).otherwise("No description.").alias("overview"),
        "original_language", "status", F.coalesce(F.year(date), F.lit(0)).alias("year"),
        F.coalesce(number("runtime"), F.lit(median).cast("double")).alias("runtime"), number("popularity").alias("popularity"),
        F.coalesce(number("budget"), F.lit(0.0)).alias("budget"), F.coalesce(number("revenue"), F.lit(0.0)).alias("revenue"),
        number("vote_average").alias("vote_average"), number("vote_count").alias("vote_count"), literals.names_of(F.col("genres")).alias("genres_list"),
        literals.names_of(F.col("keywords")).alias("keyword_list"),
        literals.names_of(F.col("production_companies"), limit=2).alias("companies"))


def split_list(c: Column, separator: str) -> Column:
    """The trimmed, non-blank elements of delimited text, in order; null text gives []."""
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), f"[{separator}]"), text.strip)
    return F.filter(parts, lambda part: part != "")


def normalize_genre_lists(titles: DataFrame, series: DataFrame, catalog: DataFrame,
                          second_catalog: DataFrame) -> DataFrame:
    """(source, title_id, genres) of every title of the four feeds, however they write genres.

    Titles separate genres with pipes, series with commas, and the catalogs
    print lists of records.  A title without genres has ``Unknown`` in the
    title feed and an empty list elsewhere.
    """
    unlisted = F.col("genres").isNull() | (F.col("genres") == "(no genres listed)")
    ids = catalog.select(whole_number(F.col("id")).alias("id"), "line_no", "genres").filter(F.col("id").isNotNull())

    def rows(df: DataFrame, source: str, key: str, genres: Column) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col(key).cast("long").alias("title_id"), genres.alias("genres"))

    return (rows(titles, "movie_titles", "movieId",
                 F.when(unlisted, F.array(F.lit("Unknown"))).otherwise(split_list(F.col("genres"), "|")))
            .unionAll(rows(series, "series_catalog", "anime_id", split_list(F.col("genre"), ",")))
            .unionAll(rows(keep_first(ids, ["id"], ["line_no"]), "movie_catalog", "id", literals.names_of(F.col("genres"))))
            .unionAll(rows(keep_first(second_catalog.select("id", "line_no", "genres"), ["id"], ["line_no"]),
                           "second_catalog", "id", literals.names_of(F.col("genres")))))
