import time

from cinesift.sources.sinks import TableStore


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_building_a_table_leaves_no_shuffle_files(spark, tmp_path):
    store, before = TableStore(spark, str(tmp_path)), _shuffle_files(spark)

    def build():
        step = spark.range(1000).repartition(5, "id").checkpoint()
        assert step.count() == 1000
        return step.groupBy((step.id % 7).alias("k")).count()

    setting = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    assert store.get_or_build("sevenths", build).count() == 7
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting
    end = time.time() + 10  # files are deleted in the background
    while (left := _shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    # Only the count of the finished table, which is no part of the build, may leave a shuffle.
    assert len({name.split("_")[1] for name in left}) <= 1
