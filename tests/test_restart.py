"""What one process has built is found by the next one that names the same checkpoint folder."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

RUN = """
import sys
from pyspark.sql import SparkSession
from cinesift.plans import catalog_jobs, context
from cinesift.streaming.user_state import watchlist_state_stream
folder, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", shared).getOrCreate())
before = context.context(spark, folder).store_names()
codes = catalog_jobs.encode_labels_job(spark, folder).count()
print("RESULT", "label_codes" in before, codes, watchlist_state_stream(spark, folder).count())
"""


def _process(folder, shared):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", RUN, folder, shared], capture_output=True, text=True, cwd=root, timeout=600,
                          env=os.environ | {"PYTHONPATH": root})
    return next(line.split()[1:] for line in done.stdout.splitlines() if line.startswith("RESULT"))


def test_changed_feed_is_noticed_in_one_session(spark, sf001, tmp_path):
    from cinesift.plans import catalog_jobs
    catalog = pq.read_table(os.path.join(sf001, "movie_catalog.parquet"))
    pq.write_table(catalog.slice(0, 5), tmp_path / "movie_catalog.parquet")
    few = catalog_jobs.encode_labels_job(spark, str(tmp_path)).count()
    pq.write_table(catalog, tmp_path / "movie_catalog.parquet")
    assert catalog_jobs.encode_labels_job(spark, str(tmp_path)).count() > few
