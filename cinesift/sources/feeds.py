"""Readers for raw feeds: Parquet tables in a data folder, or delimited files."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.session import join_path
from cinesift.sources.schemas import RAW_SCHEMAS


def feed_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw feed, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(feed_path(data_dir, name))


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The column names of the CSV files under ``path``, each with the files that have them in this order.

    White space, quotes and a byte order mark around a name don't count.
    """
    lines = (spark.read.option("lineSep", "\n").text(path).filter("_metadata.file_block_start = 0")
             .groupBy(F.col("_metadata.file_path").alias("file")).agg(F.first("value").alias("header")))
    headers: dict[tuple[str, ...], list[str]] = {}
    for file, header in sorted(map(tuple, lines.collect())):  # as many rows as files, which Spark lists here, too
        names = tuple(name.strip("\ufeff \t\r\"'") for name in next(csv.reader([header.lstrip("\ufeff")], skipinitialspace=True)))
        headers.setdefault(names, []).append(file)
    return headers


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A feed delivered as CSV files with a header line each, every value as it stands in the files.

    Columns are found by name, so their order may differ from file to file; further columns are
    left out, and a missing one is an error.  Fields may be quoted, with quotes doubled inside,
    and then hold commas and line breaks.  An empty field is null, quoted or not; words such as
    ``null`` are text.  Text keeps its outer white space; other types are cast, null where that
    fails.  As a line break may belong to a field, a file is read by one task: deliver large
    feeds in many files.
    """
    parts = []
    for names, files in csv_headers(spark, path).items():
        if missing := set(schema.names) - set(names):
            raise ValueError(f"{files[0]} has no column {', '.join(sorted(missing))}")
        # Names can repeat among the columns that are left out, so all get their number.
        places = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        rows = (spark.read.schema(places).option("header", True).option("multiLine", True).option("lineSep", "\n")
                .option("quote", '"').option("escape", '"').option("maxCharsPerColumn", -1).option("mode", "FAILFAST").csv(files))
        values = {f.name: F.nullif(F.col(f"c{names.index(f.name)}"), F.lit("")) for f in schema}
        parts.append(rows.select(*[(values[f.name] if f.dataType == T.StringType() else F.trim(values[f.name]).try_cast(f.dataType))
                                   .alias(f.name) for f in schema]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


class Feeds:
    """Lazy access to the raw feeds of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_feed(self.spark, self.data_dir, name)
        raise AttributeError(name)
