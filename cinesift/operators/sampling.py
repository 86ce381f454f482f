"""Splits, exact-size samples and dense id indexes, independent of partitioning.

Every draw is a seeded hash of the row's key (:mod:`cinesift.functions.draws`),
so results do not depend on how the data is split into partitions.  Exact
``n``-row samples never sort the whole table or funnel ``n`` rows per
partition into one task: draws are counted per fine hash bucket, a prefix
over the (small) bucket table finds the boundary bucket, and only that
bucket's rows are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions.draws import draw_bits, uniform
from cinesift.operators.common import with_stats

BUCKETS = 1 << 20


def split_ratings(ratings: DataFrame, keys: Sequence[str] = ("feed", "userId", "movieId"),
                  train: float = 0.8, seed: int = 42, salt: str = "split") -> DataFrame:
    """Add ``side``: 'train' when the row's seeded draw is below ``train``."""
    u = uniform(seed, salt, *keys)
    return ratings.withColumn("side", F.when(u < train, F.lit("train")).otherwise(F.lit("test")))


def sample_exact(df: DataFrame, keys: Sequence[str], n: int | DataFrame, seed: int = 42,
                 salt: str = "sample", buckets: int = BUCKETS) -> DataFrame:
    """Exactly ``min(n, N)`` rows, uniformly without replacement.

    ``n`` may be an int or a one-row frame with a column ``n`` (a size that
    is itself computed from data).  Rows are ordered by a 60-bit seeded hash
    of their key (ties broken by the key text), which is equivalent to a
    uniform random permutation.
    """
    bits = draw_bits(seed, salt, *keys)
    drawn = df.withColumn("_bits", bits).withColumn(
        "_bucket", F.floor(F.col("_bits") / F.lit(float(1 << 60) / buckets)).cast("long"))
    counts = drawn.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    need = n if isinstance(n, DataFrame) else df.sparkSession.range(1).select(F.lit(int(n)).alias("n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_cnt").over(running))
    cut = with_stats(cum, need.select(F.col("n").cast("long").alias("_n")))
    # the boundary bucket is the first whose running count reaches n
    boundary = (cut.filter(F.col("_cum") >= F.col("_n"))
                .agg(F.min(F.struct("_bucket", "_cum", "_cnt", "_n")).alias("b"))
                .select(F.col("b._bucket").alias("_edge"),
                        (F.col("b._n") - (F.col("b._cum") - F.col("b._cnt"))).alias("_take")))
    # with n >= N there is no boundary: every row is taken
    tagged = drawn.crossJoin(F.broadcast(boundary.unionByName(
        df.sparkSession.range(1).select(F.lit(None).cast("long").alias("_edge"),
                                        F.lit(None).cast("long").alias("_take")))
        .agg(F.max("_edge").alias("_edge"), F.max("_take").alias("_take"))))
    below = tagged.filter(F.col("_edge").isNull() | (F.col("_bucket") < F.col("_edge")))
    edge = tagged.filter(F.col("_bucket") == F.col("_edge"))
    order = [F.col("_bits")] + [F.col(k) for k in keys]
    edge = edge.withColumn("_r", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))) \
               .filter(F.col("_r") <= F.col("_take")).drop("_r")
    return below.unionByName(edge).drop("_bits", "_bucket", "_edge", "_take")


def sample_rows(train: DataFrame, n: int = 200_000, seed: int = 42,
                keys: Sequence[str] = ("feed", "userId", "movieId")) -> DataFrame:
    return sample_exact(train, keys, n, seed, salt="sample_rows")


def sample_by_activity(train: DataFrame, target: int = 3_000_000, light: int = 20, seed: int = 42,
                       user_keys: Sequence[str] = ("feed", "userId"),
                       keys: Sequence[str] = ("feed", "userId", "movieId")) -> DataFrame:
    """All rows of light users (< ``light`` rows), filled to ``target`` from the rest."""
    per_user = train.groupBy(*user_keys).agg(F.count(F.lit(1)).alias("_rows"))
    tagged = train.join(per_user, list(user_keys))
    light_rows = tagged.filter(F.col("_rows") < light).drop("_rows")
    heavy_rows = tagged.filter(F.col("_rows") >= light).drop("_rows")
    need = light_rows.agg(F.count(F.lit(1)).alias("_l")).select(
        F.greatest(F.lit(target) - F.col("_l"), F.lit(0)).alias("n"))
    return light_rows.unionByName(sample_exact(heavy_rows, keys, need, seed, salt="sample_heavy"))


def dense_index(df: DataFrame, ids: Sequence[str], order: str, buckets: int = 4096) -> DataFrame:
    """(ids..., idx): 0-based index of each id by its first ``order`` value.

    Two-level numbering: ids are grouped into ranges of their first
    position; a prefix sum over the range counts gives each range's offset
    and a window inside each range numbers its ids.
    """
    firsts = df.groupBy(*ids).agg(F.min(order).alias("_first"))
    span = firsts.agg(F.min("_first").cast("double").alias("_lo"), F.max("_first").cast("double").alias("_hi"))
    # ranges are computed in floating point: monotone in the position, and
    # safe for positions spanning the whole long range (such as hashes)
    width = F.greatest(F.lit(1.0), (F.col("_hi") - F.col("_lo") + 1.0) / buckets)
    pos = F.col("_first").cast("double")
    bucketed = with_stats(firsts, span).withColumn(
        "_range", F.least(F.floor((pos - F.col("_lo")) / width), F.lit(buckets - 1)).cast("long")) \
        .drop("_lo", "_hi")
    sizes = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_range").orderBy("_first", *ids)
    numbered = bucketed.withColumn("_r", F.row_number().over(inner))
    return (numbered.join(F.broadcast(offsets), "_range")
            .select(*ids, (F.col("_offset") + F.col("_r") - 1).cast("long").alias("idx")))


def index_ids(ratings: DataFrame) -> DataFrame:
    """(kind, feed, id, idx) for users (feed, userId) and movies by first appearance."""
    users = dense_index(ratings, ["feed", "userId"], "line_no").select(
        F.lit("user").alias("kind"), "feed", F.col("userId").alias("id"), "idx")
    items = dense_index(ratings, ["movieId"], "line_no").select(
        F.lit("item").alias("kind"), F.lit(None).cast("string").alias("feed"),
        F.col("movieId").alias("id"), "idx")
    return users.unionByName(items)


def split_exact(df: DataFrame, key: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``side`` with exactly ceil(test * N) 'test' rows (a seeded uniform choice)."""
    need = df.agg(F.ceil(F.count(F.lit(1)) * F.lit(test)).alias("n"))
    chosen = sample_exact(df.select(key), [key], need, seed, salt="split_exact").withColumn("_t", F.lit(True))
    return (df.join(chosen, key, "left")
            .withColumn("side", F.when(F.col("_t"), F.lit("test")).otherwise(F.lit("train"))).drop("_t"))
