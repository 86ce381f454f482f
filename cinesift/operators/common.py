"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key in the given order (lowest first).

    A ranking window filtered on ``= 1``: Spark plans it with a partial
    group limit before the shuffle, so every map task already drops all but
    its own first row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n per key by ``order`` (a rank column is added)."""
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def one_row_stats(df: DataFrame, *aggs: Column) -> DataFrame:
    """A one-row aggregate, ready to be broadcast against the rows it scales."""
    return F.broadcast(df.agg(*aggs))


def with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row (broadcast, no shuffle)."""
    return df.crossJoin(F.broadcast(stats))


def empty_strings() -> Column:
    return F.array().cast("array<string>")
