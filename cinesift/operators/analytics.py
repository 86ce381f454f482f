"""Catalog statistics, histograms and data audits.

All statistics are aggregations: scalar ranges come from one aggregate row
that is broadcast back, and counts are grouped aggregations with map-side
combine, so a dominant value never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.operators.common import top_n, with_stats

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)

HISTOGRAM_MEASURE_NAMES = ("vote_average", "weighted_score", "runtime", "log_vote_count",
                           "log_popularity")


def histogram_measures():
    """The five catalog histogram measures: (name, value expression, row filter)."""
    return (
        ("vote_average", F.col("vote_average"), None),
        ("weighted_score", F.col("weighted_score"), None),
        ("runtime", F.col("runtime"), (F.col("runtime") > 30) & (F.col("runtime") < 300)),
        ("log_vote_count", F.log10("vote_count"), F.col("vote_count") > 0),
        ("log_popularity", F.log10("popularity"), F.col("popularity") > 0),
    )


def ratings_summary(ratings: DataFrame, all_label: str = "all") -> DataFrame:
    """Rows, users, movies and rating range per feed plus an overall row.

    Ratings are first brought down to one row per user and one per movie, so that no task
    holds them once for every total and every distinct count.
    """
    total = F.grouping("feed").alias("_total")
    by_user = (ratings.groupBy("feed", "userId").agg(F.count(F.lit(1)).alias("n"), F.min("rating").alias("lo"), F.max("rating").alias("hi"))
               .rollup("feed").agg(
        F.sum("n").alias("n_ratings"),
        F.count_if(F.col("feed").isNotNull() & F.col("userId").isNotNull()).alias("n_users"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"), total))
    by_movie = (ratings.select("feed", "movieId").distinct().rollup("feed").agg(F.count_distinct("movieId").alias("n_movies"), total)
                .withColumnsRenamed({"feed": "_feed", "_total": "_all"}))
    grouped = by_user.join(by_movie, F.col("feed").eqNullSafe(F.col("_feed")) & (F.col("_total") == F.col("_all")))
    return grouped.select(F.when(F.col("_total") == 1, F.lit(all_label)).otherwise(F.col("feed")).alias("feed"),
                          "n_ratings", "n_users", "n_movies", "min_rating", "max_rating")


def _bin_of(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based equal-width bin; the last bin is closed on the right.

    The first guess ``floor((v - lo) / w)`` is corrected against the bin
    edges ``lo + i * w`` so that floating error never moves a value across
    an edge.
    """
    guess = F.least(F.greatest(F.floor((value - lo) / width), F.lit(0)), F.lit(bins - 1))
    lower = lo + guess * width
    upper = lo + (guess + 1) * width
    fixed = (F.when(value < lower, guess - 1)
             .when((guess < bins - 1) & (value >= upper), guess + 1)
             .otherwise(guess))
    return (F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).cast("int")


def _ranges(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: (lo, width-base hi) with a constant range widened by 0.5 each side."""
    agg = values.groupBy(*keys).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    same = F.col("_min") == F.col("_max")
    return agg.select(*keys,
                      F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                      F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))


def histograms(values: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histograms of (measure, value) rows, every bin present.

    One aggregate per measure gives its range; bin counts are a grouped
    count; the 40 bin rows per measure come from ``sequence`` and are joined
    with the counts, so empty bins show ``n = 0``.
    """
    values = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    ranges = _ranges(values, ["measure"], "value").withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = values.join(F.broadcast(ranges), "measure")
    counts = (binned.select("measure", _bin_of(F.col("value"), F.col("lo"), F.col("w"), bins).alias("bin"))
              .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = ranges.select("measure", "lo", "hi", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    edges = grid.select(
        "measure", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"))
    return (edges.join(counts, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int"), "bin_lo", "bin_hi",
                    F.coalesce("n", F.lit(0).cast("long")).alias("n")))


def measure_values(master: DataFrame, measures=None) -> DataFrame:
    """Long (measure, value) rows of the chosen master measures, one pass."""
    cells = []
    for name, expr, cond in (measures or histogram_measures()):
        v = expr if cond is None else F.when(cond, expr)
        cells.append(F.struct(F.lit(name).alias("measure"), v.cast("double").alias("value")))
    return master.select(F.explode(F.array(*cells)).alias("c")).select("c.measure", "c.value")


def catalog_histograms(master: DataFrame, bins: int = 40) -> DataFrame:
    return histograms(measure_values(master), bins)


def items_per_year(master: DataFrame, since: int = 1950) -> DataFrame:
    return (master.filter(F.col("year") >= since).groupBy("year")
            .agg(F.count(F.lit(1)).alias("n")).select(F.col("year").cast("int"), "n"))


def _ranked_counts(counts: DataFrame, key: str, n: int, out_key: str) -> DataFrame:
    ranked = top_n(counts, [], [F.col("n").desc(), F.col(key).asc()], n)
    return ranked.select(F.col("rank").cast("int"), F.col(key).alias(out_key), "n")


def top_genres(master: DataFrame, n: int = 15) -> DataFrame:
    """Most frequent genres; a title counts once per listed genre."""
    counts = (master.select(F.explode("genre_list").alias("genre"))
              .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))
    return _ranked_counts(counts, "genre", n, "genre")


def top_values(master: DataFrame, col: str, n: int = 15, out: str | None = None) -> DataFrame:
    """Most frequent non-null values of a column (placeholders included)."""
    counts = (master.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")))
    return _ranked_counts(counts, col, n, out or col)


def genre_scores(master: DataFrame, min_items: int = 10, n: int = 15) -> DataFrame:
    """Mean weighted score per genre with at least ``min_items`` scored titles."""
    per = (master.select(F.explode("genre_list").alias("genre"), "weighted_score")
           .filter(F.col("weighted_score").isNotNull())
           .groupBy("genre").agg(F.avg("weighted_score").alias("mean_score"),
                                 F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") >= min_items))
    ranked = top_n(per, [], [F.col("mean_score").desc(), F.col("genre").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "genre", "mean_score", "n")


def decade_engagement(master: DataFrame, since: int = 1950) -> DataFrame:
    return (master.filter(F.col("year") >= since)
            .groupBy((F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"))
            .agg(F.avg(F.coalesce(F.col("rating_count").cast("double"), F.lit(0.0))).alias("mean_rating_count"),
                 F.count(F.lit(1)).alias("n_titles")))


def score_density(master: DataFrame, bins: int = 40, x: str = "vote_average",
                  y: str = "weighted_score") -> DataFrame:
    """2-D bin counts of two measures (each axis binned over its own range)."""
    pts = master.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    same_x = F.min("x") == F.max("x")
    same_y = F.min("y") == F.max("y")
    stats = pts.agg(
        F.when(same_x, F.min("x") - 0.5).otherwise(F.min("x")).alias("xlo"),
        F.when(same_x, F.max("x") + 0.5).otherwise(F.max("x")).alias("xhi"),
        F.when(same_y, F.min("y") - 0.5).otherwise(F.min("y")).alias("ylo"),
        F.when(same_y, F.max("y") + 0.5).otherwise(F.max("y")).alias("yhi"))
    j = with_stats(pts, stats)
    xb = _bin_of(F.col("x"), F.col("xlo"), (F.col("xhi") - F.col("xlo")) / bins, bins)
    yb = _bin_of(F.col("y"), F.col("ylo"), (F.col("yhi") - F.col("ylo")) / bins, bins)
    return j.groupBy(xb.alias("x_bin"), yb.alias("y_bin")).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                    accuracy: int = 20000) -> DataFrame:
    """Exact quantiles (linear interpolation between order statistics) per column.

    Returns (column_name, q: array<double>) without holding a column's values
    in one buffer.  Pass 1 brackets each target rank with ``percentile_approx``
    (rank error at most n / accuracy); pass 2 counts the rows below each
    bracket and collapses the rows inside it to (value, count); a running sum
    over those few distinct values finds the exact order statistics.  A
    bracket that misses its ranks falls back to the whole column's distinct
    values for that quantile, which is still exact.
    """
    eps = 2.0 / accuracy
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
                      for c in cols])
    long = df.select(F.explode(cells).alias("x")).select("x.column_name", "x.v").filter(F.col("v").isNotNull())
    lows = [max(p - eps, 0.0) for p in probs]
    highs = [min(p + eps, 1.0) for p in probs]
    brackets = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", lows, accuracy).alias("lo_v"),
        F.percentile_approx("v", highs, accuracy).alias("hi_v"))
    targets = brackets.select(
        "column_name", "n", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("pi", "p"),
        "lo_v", "hi_v")
    targets = targets.select(
        "column_name", "n", "pi", "p",
        F.col("lo_v")[F.col("pi")].alias("L"), F.col("hi_v")[F.col("pi")].alias("U"),
        ((F.col("n") - 1) * F.col("p")).alias("h"))
    first = _pick_quantiles(long, targets)
    good = first.filter(F.col("q").isNotNull() & (F.col("below") <= F.floor("h")))
    # a bracket that missed its ranks is redone over the whole column (still exact)
    missed = (targets.join(good.select("column_name", "pi"), ["column_name", "pi"], "left_anti")
              .withColumn("L", F.lit(float("-inf"))).withColumn("U", F.lit(float("inf"))))
    allq = good.select("column_name", "pi", "q").unionByName(
        _pick_quantiles(long, missed).select("column_name", "pi", "q"))
    return allq.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pi", "q"))), lambda x: x["q"]).alias("q"))


def _pick_quantiles(long: DataFrame, targets: DataFrame) -> DataFrame:
    """Order statistics floor(h) and ceil(h) of each target from its bracket [L, U]."""
    joined = long.join(F.broadcast(targets.select("column_name", "pi", "L", "U")), "column_name")
    below = joined.groupBy("column_name", "pi").agg(F.count_if(F.col("v") < F.col("L")).alias("below"))
    inside = (joined.filter((F.col("v") >= F.col("L")) & (F.col("v") <= F.col("U")))
              .groupBy("column_name", "pi", "v").agg(F.count(F.lit(1)).alias("c")))
    running = Window.partitionBy("column_name", "pi").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(below, ["column_name", "pi"]).join(targets.select("column_name", "pi", "h"),
                                                             ["column_name", "pi"])
              .withColumn("_end", F.col("below") + F.sum("c").over(running)))  # ranks below _end are <= v
    picks = ranked.groupBy("column_name", "pi").agg(
        F.min_by("v", F.when(F.col("_end") > F.floor("h"), F.col("v"))).alias("x_lo"),
        F.min_by("v", F.when(F.col("_end") > F.ceil("h"), F.col("v"))).alias("x_hi"),
        F.first("h").alias("h"), F.first("below").alias("below"))
    return picks.withColumn("q", F.col("x_lo") + (F.col("h") - F.floor("h")) * (F.col("x_hi") - F.col("x_lo")))


def profile_table(df: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Per column: type, nulls and, for numbers, count, moments, min, quartiles, max.

    Counts and moments come from one wide aggregation, unpivoted to one row
    per column; quartiles are exact (see :func:`exact_quantiles`).
    """
    aggs, rows = [], []
    numeric_cols = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"nn{i}"))
        numeric = isinstance(field.dataType, NUMERIC_TYPES)
        if numeric:
            numeric_cols.append(field.name)
            d = c.cast("double")
            aggs += [F.count(d).alias(f"n{i}"), F.avg(d).alias(f"mean{i}"), F.stddev_samp(d).alias(f"std{i}"),
                     F.min(d).alias(f"min{i}"), F.max(d).alias(f"max{i}")]
        nul = F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"nn{i}").cast("long").alias("n_null"),
            (F.col(f"n{i}") if numeric else F.lit(None)).cast("long").alias("n"),
            (F.col(f"mean{i}") if numeric else nul).alias("mean"),
            (F.col(f"std{i}") if numeric else nul).alias("std"),
            (F.col(f"min{i}") if numeric else nul).alias("min"),
            (F.col(f"max{i}") if numeric else nul).alias("max")))
    base = df.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    quart = exact_quantiles(df, numeric_cols, probs) if numeric_cols else None
    if quart is None:
        out = base.withColumn("q", F.lit(None).cast("array<double>"))
    else:
        out = base.join(quart, "column_name", "left")
    return out.select("column_name", "data_type", "n_null", "n", "mean", "std", "min",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def dataset_inventory(spark: SparkSession, tables: dict[str, DataFrame | None],
                      rating_tables: Sequence[str] = ("movie_ratings", "series_ratings")) -> DataFrame:
    """Rows and columns per table, an ``ALL`` row, and the rating row total.

    Each table contributes one aggregate row; the rows are unioned and the
    totals come from one more aggregation over them -- nothing is counted on
    the driver.
    """
    schema = "table_name string, n_rows long, n_columns int, columns array<string>"
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, None, None, [])], schema))
            continue
        cols = F.array(*[F.lit(c) for c in df.columns]).cast("array<string>")
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"),
            cols.alias("columns")))
    per_table = parts[0]
    for p in parts[1:]:
        per_table = per_table.unionByName(p)
    present = [n for n, df in tables.items() if df is not None]
    common = sorted(set.intersection(*[set(tables[n].columns) for n in present])) if present else []
    n_distinct = len({c for n in present for c in tables[n].columns})
    totals = per_table.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.col("table_name").isin(*rating_tables), F.col("n_rows"))).alias("rating_rows"))
    all_row = totals.select(F.lit("ALL").alias("table_name"), "n_rows",
                            F.lit(n_distinct).cast("int").alias("n_columns"),
                            F.array(*[F.lit(c) for c in common]).cast("array<string>").alias("columns"))
    inventory = per_table.unionByName(all_row)
    return with_stats(inventory, totals.select("rating_rows"))
