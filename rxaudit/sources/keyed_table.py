"""A stored table with one row per key, kept current by merging batches into it.

Rows lie in parts by a hash of their key.  A merge reads and rewrites only the parts that
its batch touches.  The new parts are first written beside the table and then put in
place, so a merge that was stopped at any point is finished by calling it again with the
same ``merge_id``: what was complete is put in place, what was not is made anew from the
untouched table.  One merge at a time; readers should not read while parts are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = 64
Combine = Callable[[DataFrame], DataFrame]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_keyed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table's rows with the columns of ``ddl``; none before the first merge."""
    empty = spark.createDataFrame([], ddl)
    if not exists(spark, path):
        return empty
    return spark.read.schema(f"{ddl}, part int").parquet(path).select(*empty.columns)


def merge_into(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    combine: Combine,
    merge_id: object,
    parts: int = PARTS,
    apart: str | None = None,
) -> None:
    """Merge ``rows`` into the table at ``path``.

    ``combine`` turns rows of equal keys, old and new ones alike, into one row of the same
    columns.  ``merge_id`` names this merge, for instance by a stream's batch id; ``parts``
    must stay the same for a table.  ``apart`` names a date among the keys whose days get
    ``parts`` parts each, so that a merge leaves all other days alone.
    """
    spark = rows.sparkSession
    staged = f"{path.rstrip('/')}_merges/{merge_id}"
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    if apart:
        part = F.unix_date(apart) * parts + part
    if not exists(spark, f"{staged}/_SUCCESS"):
        incoming = combine(rows).withColumn("part", part).persist()
        if exists(spark, path):
            # Part numbers, as literals that prune the scan.
            touched = [row["part"] for row in incoming.select("part").distinct().collect()]
            stored = spark.read.schema(incoming.schema).parquet(path).filter(F.col("part").isin(touched))
            merged = combine(incoming.unionByName(stored).drop("part")).withColumn("part", part)
        else:
            merged = incoming
        merged.repartition("part").write.mode("overwrite").partitionBy("part").parquet(staged)
        incoming.unpersist()
    schema = combine(rows).withColumn("part", part).schema
    finished = spark.read.schema(schema).parquet(staged)
    (
        finished.repartition("part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(path)
    )
