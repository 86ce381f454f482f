"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinesift.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its least node.

    Links are replaced by links to ever smaller neighbours, in turn among
    larger and among smaller ones, until each component is a star around its
    least node.  The rounds needed grow with the logarithm of a component's
    width, and no round has more links than the one before has nodes and links.
    """
    both = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, state = stored(both, "links"), None
    while True:
        around = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionAll(least.filter("m < a").select("a", F.col("m").alias("b"))).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        written = Observation()  # taken while the links are written, without a job of its own
        stars = stored(small.unionAll(lower.select("a", F.col("m").alias("b"))).distinct().observe(
            written, F.count("*").alias("links"), F.bit_xor(F.xxhash64("a", "b")).alias("digest")), "links")
        if written.get == state:
            break
        state = written.get
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
