"""Portable seeded draws.

``uniform(seed, salt, keys)`` is a number in [0, 1) that depends only on the
seed, a per-use salt and the row's key values -- never on partitioning or row
order -- so splits and samples are reproducible on any cluster layout.  It is
the first 32 bits of ``md5('seed:salt:key1:key2...')`` divided by 2**32, which
any engine with MD5 can recompute.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_text(seed: int, salt: str, *keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("")) for k in keys]
    return F.concat_ws(":", *parts)


def uniform(seed: int, salt: str, *keys) -> Column:
    """Seeded uniform draw in [0, 1) from the given key columns."""
    hexa = F.substring(F.md5(draw_text(seed, salt, *keys)), 1, 8)
    return F.conv(hexa, 16, 10).cast("double") / F.lit(4294967296.0)


def drawn_number(seed: int, salt: str, key: str) -> float:
    """What ``uniform`` gives for one key, its text being ``key``."""
    return int(hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def draw_bits(seed: int, salt: str, *keys) -> Column:
    """64 bits of the same digest as a signed long, for tie-free orderings."""
    hexa = F.substring(F.md5(draw_text(seed, salt, *keys)), 1, 15)
    return F.conv(hexa, 16, 10).cast("long")
