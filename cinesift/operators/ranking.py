"""Ranked lists: title lookup, search, top lists, explanations and recommendations.

Requests are tables (many titles, users or queries at once), and every
ranking is a window per request with a literal rank bound, which Spark
plans as a partial group limit before the shuffle.  Ties always break on
ascending id.  Display formatting runs last, on the winners only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.numbers import display_round
from cinesift.functions.text import is_blank, match_key
from cinesift.operators.common import top_n, with_stats

TITLE_REASON = "Similar narrative structure and style"
USER_REASON = "Recommended based on your taste"


# --------------------------------------------------------------------------- lookups
def title_keys(master: DataFrame) -> DataFrame:
    """(key, item_id): the first catalog item per match key."""
    keyed = master.select(match_key(F.col("title")).alias("key"), "item_id", "src_order") \
                  .filter(F.col("key").isNotNull())
    return keyed.groupBy("key").agg(F.min_by("item_id", F.struct("src_order", "item_id")).alias("item_id"))


def resolve_titles(requests: DataFrame, master: DataFrame, fallback: bool = False,
                   text_col: str = "request") -> DataFrame:
    """(request, item_id): exact case- and space-insensitive title match.

    With ``fallback`` an unmatched request takes the first catalog title
    whose key contains the request key (a substring search over the
    catalog, see :func:`search_titles`).
    """
    req = requests.select(F.col(text_col).alias("request")).distinct() \
                  .withColumn("key", match_key(F.col("request")))
    exact = req.join(title_keys(master), "key", "left").select("request", "key", "item_id")
    if not fallback:
        return exact.select("request", "item_id")
    missing = exact.filter(F.col("item_id").isNull()).select("request", "key")
    found = substring_matches(missing.select(F.col("request").alias("query"), F.col("key").alias("q")),
                              master, n=1)
    filled = exact.join(found.select(F.col("query").alias("request"), F.col("item_id").alias("_fb")),
                        "request", "left")
    return filled.select("request", F.coalesce("item_id", "_fb").alias("item_id"))


def _grams(text: Column, size: Column) -> Column:
    """Distinct substrings of ``size`` characters of a text."""
    n = F.length(text) - size + 1
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                        lambda i: F.substring(text, i, size)))


def substring_matches(queries: DataFrame, master: DataFrame, n: int = 10, shortest: int = 0) -> DataFrame:
    """Catalog titles containing each query key ``q`` (literal), first ``n`` in catalog order.

    Instead of testing every query against every title, titles are indexed
    by their substrings of ``shortest`` to 3 characters; each query joins
    only the titles sharing its rarest substring, and the literal
    ``contains`` test runs on those candidates.  Queries under ``shortest``
    characters match nothing.  Returns (query, rank, item_id, title).
    """
    titles = master.select("item_id", "title", "src_order", F.lower(F.col("title")).alias("t")) \
                   .filter(F.col("t").isNotNull())
    index = titles.select("item_id", "title", "src_order", "t",
                          F.explode(F.array(*[
                              F.struct(F.lit(g).alias("g"), _grams(F.col("t"), F.lit(g)).alias("grams"))
                              for g in range(shortest, 4)])).alias("x")) \
        .select("item_id", "title", "src_order", "t", F.col("x.g").alias("g"),
                F.explode("x.grams").alias("gram"))
    freq = index.groupBy("g", "gram").agg(F.count(F.lit(1)).alias("freq"))
    q = queries.filter(F.length("q") >= shortest).withColumn("g", F.least(F.length("q"), F.lit(3)))
    q_grams = q.select("query", "q", "g", F.explode(_grams(F.col("q"), F.col("g"))).alias("gram"))
    rarest = (q_grams.join(freq, ["g", "gram"], "left")
              .groupBy("query", "q", "g")
              .agg(F.min_by("gram", F.struct(F.coalesce("freq", F.lit(0)), "gram")).alias("gram"),
                   F.min(F.coalesce("freq", F.lit(0))).alias("_min")))
    cand = (rarest.filter(F.col("_min") > 0).join(index, ["g", "gram"])
            .filter(F.col("t").contains(F.col("q"))))
    ranked = top_n(cand, ["query"], [F.col("src_order").asc(), F.col("item_id").asc()], n)
    return ranked.select("query", F.col("rank").cast("int"), "item_id", "title")


def search_titles(queries: DataFrame, master: DataFrame, n: int = 10, text_col: str = "query") -> DataFrame:
    """First ``n`` titles containing each query (lower-cased, edge-trimmed, >= 2 chars)."""
    q = queries.select(F.col(text_col).alias("query")).distinct().withColumn("q", match_key(F.col("query")))
    return substring_matches(q, master, n, shortest=2)


# --------------------------------------------------------------------------- top lists
def top_items(master: DataFrame, n: int = 10) -> DataFrame:
    return top_n(master, [], [F.col("weighted_score").desc_nulls_last(), F.col("item_id").asc()], n)


def top_by_genre(master: DataFrame, genres: DataFrame, n: int = 10) -> DataFrame:
    """Per requested genre text, the best items whose genre list has an element containing it."""
    req = genres.select("genre", F.lower("genre").alias("_g")).distinct()
    elems = master.select("item_id", "weighted_score", F.explode("genre_list").alias("_e")) \
                  .withColumn("_e", F.lower("_e")).select("item_id", "weighted_score", "_e").distinct()
    hits = elems.join(F.broadcast(req), F.col("_e").contains(F.col("_g"))) \
                .select("genre", "item_id", "weighted_score").distinct()
    ranked = top_n(hits, ["genre"], [F.col("weighted_score").desc_nulls_last(), F.col("item_id").asc()], n)
    return ranked.select("genre", F.col("rank").cast("int"), "item_id", "weighted_score")


def reason_text(genre_list: Column, keyword_list: Column, fallback: str = TITLE_REASON) -> Column:
    g = F.coalesce(genre_list, F.array().cast("array<string>"))
    k = F.coalesce(keyword_list, F.array().cast("array<string>"))
    parts = F.array(
        F.when(F.size(g) > 0, F.concat(F.lit("Matching genre: "), F.array_join(F.slice(g, 1, 2), ", "))),
        F.when(F.size(k) > 0, F.concat(F.lit("Similar themes: "), F.array_join(F.slice(k, 1, 3), ", "))))
    joined = F.array_join(F.filter(parts, lambda p: p.isNotNull()), " | ")
    return F.when(joined == "", F.lit(fallback)).otherwise(joined)


def explain(ranked: DataFrame, master: DataFrame, fallback: str = TITLE_REASON) -> DataFrame:
    """Attach display fields and a reason to ranked (…, item_id) rows."""
    m = master.select("item_id", "title", "year", "genre_list", "director", "cast_list", "overview",
                      "keyword_list", "vote_average", F.col("weighted_score").alias("_ws"))
    j = ranked.join(m, "item_id", "left")
    cast = F.when(F.size(F.coalesce("cast_list", F.array())) > 0,
                  F.array_join(F.slice("cast_list", 1, 5), ", ")).otherwise(F.lit("N/A"))
    return j.withColumns({
        "genres": F.array_join(F.slice(F.coalesce("genre_list", F.array().cast("array<string>")), 1, 3), ", "),
        "cast": cast,
        "synopsis": F.col("overview"),
        "reason": reason_text(F.col("genre_list"), F.col("keyword_list"), fallback),
        "vote_avg": display_round(F.col("vote_average"), 1),
        "score": display_round(F.col("_ws"), 2),
    })


def top_titles_explained(master: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_items(master, n).select(F.col("rank").cast("int"), "item_id")
    out = explain(ranked, master)
    return out.select("rank", "item_id", "title", F.col("year").cast("int"), "genres", "director", "cast",
                      "synopsis", "reason", "vote_avg", "score")


def catalog_page(master: DataFrame, page: int = 1, per_page: int = 10) -> DataFrame:
    """One page of the catalog by weighted score with total rows and pages.

    ``orderBy.offset.limit`` keeps only ``page * per_page`` rows per task
    (a top-k, not a full sort); positions inside the page are numbered on
    that small result.
    """
    start = (page - 1) * per_page
    rows = (master.select("item_id", "title", "weighted_score")
            .orderBy(F.col("weighted_score").desc_nulls_last(), F.col("item_id").asc())
            .offset(start).limit(per_page))
    ranked = top_n(rows, [], [F.col("weighted_score").desc_nulls_last(), F.col("item_id").asc()], per_page,
                   rank_col="_r")
    totals = master.agg(F.count(F.lit(1)).alias("total")) \
                   .withColumn("pages", F.ceil(F.col("total") / F.lit(per_page)).cast("long"))
    return with_stats(ranked, totals).select((F.col("_r") + F.lit(start)).cast("long").alias("position"),
                                             "item_id", "title", "total", "pages")


# --------------------------------------------------------------------------- recommendations
def recommend_by_title(seeds: DataFrame, master: DataFrame, neighbours: DataFrame, scores: DataFrame,
                       n: int = 5, pool: int = 100, min_score: float = 6.5, min_votes: float = 100,
                       weights=(5.0, 0.3, 0.2), unknown_score: float = 5.5) -> DataFrame:
    """Up to ``n`` quality-gated neighbours per seed title, reranked by a blend.

    ``seeds``: (seed, item_id) resolved requests; ``neighbours``: each item's
    nearest items (item_id, other_id, similarity), at least ``pool`` per item.
    The gate applies after the pool is cut, so a seed may get fewer rows.
    """
    w_cos, w_ws, w_ens = weights
    nb = top_n(neighbours.filter(F.col("similarity") > 0), ["item_id"],
               [F.col("similarity").desc(), F.col("other_id").asc()], pool, rank_col="_pool")
    cand = (seeds.filter(F.col("item_id").isNotNull()).select("seed", F.col("item_id").alias("_seed_item"))
            .join(nb.select(F.col("item_id").alias("_seed_item"), F.col("other_id").alias("item_id"), "similarity"),
                  "_seed_item"))
    gate = master.select("item_id", "weighted_score", "vote_count") \
                 .filter((F.col("weighted_score") >= min_score) & (F.col("vote_count") >= min_votes))
    ens = scores.select("item_id", "ensemble_score")
    scored = (cand.join(gate, "item_id").join(ens, "item_id", "left")
              .withColumn("blend_score", F.round(w_cos * F.col("similarity") + w_ws * F.col("weighted_score")
                                                 + w_ens * F.coalesce("ensemble_score", F.lit(unknown_score)), 9)))
    ranked = top_n(scored, ["seed"], [F.col("blend_score").desc(), F.col("item_id").asc()], n)
    out = explain(ranked.select("seed", F.col("rank").cast("int"), "item_id", "similarity", "blend_score"), master)
    return out.select("seed", "rank", "item_id", "similarity", "blend_score", "title", "reason", "score")


def item_signals(master: DataFrame, scores: DataFrame, links: DataFrame, model_items: DataFrame,
                 unknown_score: float = 5.5) -> DataFrame:
    """Per master item: weighted and ensemble scores and the factors of its movie.

    The catalog id maps back to the rating-space movie through the links
    (the lowest movieId when several share a catalog id).  Items without
    factors carry null bias and factors, which the scorer treats as unknown.
    """
    movie = links.groupBy(F.col("tmdbId").alias("item_id")).agg(F.min("movieId").alias("movieId"))
    sc = scores.select("item_id", F.col("weighted_score").alias("_w"), F.col("ensemble_score").alias("_e"))
    items = (master.select("item_id").join(sc, "item_id", "left").join(movie, "item_id", "left")
             .join(model_items, "movieId", "left"))
    return items.select(F.col("item_id").alias("item"), "b_i", "q",
                        F.coalesce("_w", F.lit(unknown_score)).alias("weighted"),
                        F.coalesce("_e", F.lit(unknown_score)).alias("ensemble"))


def fuse_recommendations(content: DataFrame, collab: DataFrame, ensemble: DataFrame, n: int = 4,
                         weights=(0.40, 0.35, 0.25)) -> DataFrame:
    """Merge content and collaborative lists per request with min-max scaled signals.

    ``content`` and ``collab``: (request, item_id, score); ``ensemble``:
    (item_id, ensemble_score).  Missing signals are 0; each signal is scaled
    to [0, 1] within the request's merged list (a constant signal scales to
    1); the weighted sum is rounded to 4 places and ranked.  A title that a list
    holds more than once counts with its highest score.
    """
    lists = (content.select("request", "item_id", F.col("score").alias("c"))
             .unionByName(collab.select("request", "item_id", F.col("score").alias("s")), allowMissingColumns=True)
             .join(ensemble.select("item_id", F.col("ensemble_score").alias("e")), "item_id", "left"))
    merged = (lists.repartition("request").groupBy("request", "item_id").agg(*[F.max(x).alias(x) for x in "cse"])
              .fillna(0.0, subset=["c", "s", "e"]))
    whole = Window.partitionBy("request")
    j = merged.withColumns({f"{x}_{end}": best(x).over(whole) for x in "cse" for end, best in (("lo", F.min), ("hi", F.max))})

    def scaled(x: str) -> Column:
        lo, hi = F.col(f"{x}_lo"), F.col(f"{x}_hi")
        return F.when(hi == lo, F.lit(1.0)).otherwise((F.col(x) - lo) / (hi - lo))

    wc, ws, we = weights
    j = j.withColumn("fused", F.round(wc * scaled("c") + ws * scaled("s") + we * scaled("e"), 4))
    ranked = top_n(j, ["request"], [F.col("fused").desc(), F.col("item_id").asc()], n)
    return ranked.select("request", F.col("rank").cast("int"), "item_id", "fused",
                         F.col("c").alias("content_score"), F.col("s").alias("collab_score"),
                         F.col("e").alias("ensemble_score"))


def batch_requests(requests: DataFrame) -> DataFrame:
    """Tag each (user_id, title) request with its mode: content, collaborative or invalid."""
    mode = (F.when(~is_blank(F.col("title")), F.lit("content"))
            .when(~is_blank(F.col("user_id")), F.lit("collaborative"))
            .otherwise(F.lit("invalid")))
    return requests.select("user_id", "title").distinct().withColumn("mode", mode)
