"""Intermediate tables leave nothing behind but themselves."""

from __future__ import annotations

from rxaudit.sources.storage import DROP_SHUFFLES, saved


def test_saving_drops_the_shuffle_files_of_its_work(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        found = manager.getAllFiles()
        names = (found.apply(i).getName() for i in range(found.size()))
        return {name for name in names if name.startswith("shuffle_") and name.endswith(".data")}

    before, setting = shuffle_files(), spark.conf.get(DROP_SHUFFLES, "false")
    rows = saved(spark.range(1000).repartition(5, "id"), "test")
    assert not shuffle_files() - before
    assert rows.count() == 1000
    assert spark.conf.get(DROP_SHUFFLES, "false") == setting
