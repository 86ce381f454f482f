"""Named jobs over a data folder of raw feeds.

Each job is a function ``(spark, data_dir) -> DataFrame``.  Shared
intermediates (clean ratings, the master table, fitted models) are built
once per data folder, published atomically to the shared work folder and
reused by later jobs; see :mod:`cinesift.plans.context`.
"""
