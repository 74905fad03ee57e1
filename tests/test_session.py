"""What storing a job's intermediate rows leaves behind."""

import time

from rateseries.session import SHUFFLE_CLEANUP, store


def test_stored_rows_leave_no_shuffle_files(spark, scratch):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = spark.range(1000).repartition(3, "id")
    stored = store(rows, f"{scratch}/rows")
    left = shuffle_files() - before
    for _ in range(50):  # Spark removes them in the background
        if not left:
            break
        time.sleep(0.1)
        left &= shuffle_files()
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert stored.count() == rows.count() == 1000
