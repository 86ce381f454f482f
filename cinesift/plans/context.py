"""Per-data-folder context: raw feeds, shared intermediates and saved models.

Intermediates that several jobs need -- clean ratings, the rating split,
the master table, content vectors and fitted models -- are built once and
published to a versioned table store inside the shared work folder (the
session's checkpoint folder).  The store is keyed by a fingerprint of the
input files and of this package's code, so a changed feed or a new release
builds fresh tables instead of reading stale ones.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import cinesift
from cinesift.operators import catalog as cat
from cinesift.operators import cleaning as cl
from cinesift.session import join_path, ship_package, work_root
from cinesift.sources.feeds import Feeds
from cinesift.sources.schemas import FEED_NAMES
from cinesift.sources.sinks import TableStore, data_fingerprint


@cache
def _code_digest() -> str:
    """Digest of the code that makes shared tables and models; a change elsewhere leaves them valid."""
    root = os.path.dirname(cinesift.__file__)
    h = hashlib.sha1()
    for part in ("functions", "operators", "plans"):
        for name in sorted(os.listdir(os.path.join(root, part))):
            if name.endswith(".py"):
                with open(os.path.join(root, part, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:10]


_CONTEXTS: dict[tuple[int, str], "Context"] = {}


class Context:
    """Lazy, shared intermediates of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, inputs: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.inputs = inputs
        ship_package(spark)
        self.feeds = Feeds(spark, self.data_dir)
        self.root = join_path(work_root(spark), "cinesift", f"{inputs}-{_code_digest()}")
        self.store = TableStore(spark, join_path(self.root, "tables"))

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Context":
        k = (id(spark), data_dir.rstrip("/"))
        inputs = data_fingerprint(spark, data_dir, [*FEED_NAMES, "second_catalog"])
        ctx = _CONTEXTS.get(k)
        if ctx is None or ctx.spark is not spark or ctx.inputs != inputs:
            ctx = _CONTEXTS[k] = cls(spark, data_dir, inputs)
        return ctx

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def store_names(self) -> list[str]:
        """Names of the intermediates published so far."""
        from cinesift.sources.sinks import list_children
        return [n for n in list_children(self.spark, self.store.root) if self.store.exists(n)]

    def shared(self, name: str, build) -> DataFrame:
        """A published intermediate, built on first use."""
        return self.store.get_or_build(name, build)

    # ------------------------------------------------------------------ clean feeds
    def clean_ratings(self) -> DataFrame:
        return self.shared("clean_ratings", lambda: cl.clean_ratings(self.feeds.movie_ratings))

    def ratings(self) -> DataFrame:
        """Clean ratings without bookkeeping columns: (feed, userId, movieId, rating)."""
        return self.clean_ratings().select("feed", "userId", "movieId", "rating")

    @cached_property
    def links(self) -> DataFrame:
        return cl.clean_links(self.feeds.movie_links)

    def catalog(self) -> DataFrame:
        return self.shared("clean_catalog", lambda: cl.clean_catalog(self.feeds.movie_catalog))

    def credits(self) -> DataFrame:
        return self.shared("clean_credits", lambda: cl.clean_credits(self.feeds.movie_credits))

    def keywords(self) -> DataFrame:
        return self.shared("clean_keywords", lambda: cl.clean_keywords(self.feeds.movie_keywords))

    def rating_stats(self) -> DataFrame:
        return self.shared("item_rating_stats",
                           lambda: cat.item_rating_stats(self.ratings(), self.links))

    def label_codes(self) -> DataFrame:
        return self.shared("label_codes", lambda: cat.encode_labels(self.catalog()))

    def master(self) -> DataFrame:
        return self.shared("master", lambda: cat.build_master(
            self.catalog(), self.credits(), self.keywords(), self.rating_stats(),
            self.label_codes()))


def context(spark: SparkSession, data_dir: str) -> Context:
    return Context.of(spark, data_dir)


def master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return context(spark, data_dir).master().select(*cat.MASTER_COLUMNS)


def lit_null(type_name: str):
    return F.lit(None).cast(type_name)
