"""Blocked pairwise products: all-pairs work split into bounded tasks.

Pairwise scores between the rows of a sparse matrix (item x term weights,
item x rater ratings, user x item factors) are computed block against
block.  Rows are hashed into ``B`` blocks; every row is copied to the block
pairs it takes part in, and each pair of blocks becomes one co-grouped task
that multiplies two dense NumPy matrices built over the columns both blocks
share.  The work per task is bounded by the block sizes, no matter how many
rows share one hot column (a genre word, a popular movie, a heavy rater),
and Spark schedules the block pairs across the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_count(n_rows: int, block_rows: int) -> int:
    return max(1, math.ceil(n_rows / max(1, block_rows)))


def block_of(key: Column, n_blocks: int, salt: int = 17) -> Column:
    """Hash block of a key, in [0, n_blocks)."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(n_blocks)).cast("int")


def to_upper_pairs(df: DataFrame, block: str, n_blocks: int, side: str) -> DataFrame:
    """Copy rows to the block pairs (bi <= bj) they belong to.

    ``side='left'`` sends a row of block b to (b, c) for c >= b;
    ``side='right'`` sends it to (c, b) for c <= b.
    """
    b = F.col(block)
    fresh = _fresh(df)
    if side == "left":
        partner = F.explode(F.sequence(b, F.lit(n_blocks - 1)))
        return df.select(*fresh, partner.alias("_bj"), b.alias("_bi"))
    partner = F.explode(F.sequence(F.lit(0), b))
    return df.select(*fresh, partner.alias("_bi"), b.alias("_bj"))


def _fresh(df: DataFrame) -> list[Column]:
    """Re-aliased columns, so two copies of one frame can be co-grouped."""
    return [F.col(f"`{c}`").alias(c) for c in df.columns]


def to_all_pairs(df: DataFrame, block: str, n_other: int, side: str) -> DataFrame:
    """Copy rows to every (own block, other block) pair of a bipartite product."""
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
    if side == "left":
        return df.select(*_fresh(df), partner.alias("_bj"), F.col(block).alias("_bi"))
    return df.select(*_fresh(df), partner.alias("_bi"), F.col(block).alias("_bj"))


def dense(rows: pd.DataFrame, row_col: str, col_col: str, val_col: str,
          row_index: pd.Index, col_index: pd.Index) -> np.ndarray:
    """Dense matrix of (row, col, value) triples over the given indexes (sums repeats)."""
    m = np.zeros((len(row_index), len(col_index)), dtype=np.float64)
    if len(rows) and len(col_index):
        r = row_index.get_indexer(rows[row_col])
        c = col_index.get_indexer(rows[col_col])
        keep = (r >= 0) & (c >= 0)
        np.add.at(m, (r[keep], c[keep]), rows[val_col].to_numpy(dtype=np.float64)[keep])
    return m


def top_k_per_row(scores: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray, k: int | None,
                  min_score: float, exclude_same: bool) -> pd.DataFrame:
    """(row_id, col_id, score) of each row's k best columns above ``min_score``.

    Order: score descending, then column id ascending.  ``k=None`` keeps all.
    """
    if scores.size == 0:
        return pd.DataFrame({"a": [], "b": [], "score": []})
    mask = scores > min_score
    if exclude_same:
        mask &= row_ids[:, None] != col_ids[None, :]
    r, c = np.nonzero(mask)
    s = scores[r, c]
    out = pd.DataFrame({"a": row_ids[r], "b": col_ids[c], "score": s})
    if k is not None and len(out):
        out = out.sort_values(["a", "score", "b"], ascending=[True, False, True], kind="mergesort")
        out = out.groupby("a", sort=False).head(k)
    return out
