"""Where jobs write: a folder under the cluster's shared checkpoint location.

Outputs and lineage cuts go under ``spark.checkpoint.dir``, the shared folder
the cluster names; the package never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder set on the context, which starts as ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """``<shared root>/rxaudit/<parts...>``."""
    return "/".join([shared_root(spark), "rxaudit", *parts])


def new_output(spark: SparkSession, name: str) -> str:
    """A folder of its own for one call, so that earlier results stay readable."""
    return output_path(spark, name, uuid.uuid4().hex)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write Parquet; ``overwrite`` replaces the folder, or only the partitions
    present in ``df`` when ``dynamic`` is set."""
    writer = df.write.mode(mode).option(
        "partitionOverwriteMode", "dynamic" if dynamic else "static"
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_as(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a written table back with its declared column types and order."""
    names = spark.createDataFrame([], ddl).columns
    return spark.read.schema(ddl).parquet(path).select(*names)


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to a new shared folder and read it back.

    Cuts lineage at the cost of one pass: a later stage, or a lost executor,
    rereads the files instead of repeating the work that made them.  Spark
    then drops the shuffle files of that work at once.
    """
    path = output_path(df.sparkSession, "work", f"{label}-{uuid.uuid4().hex}")
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, "false")
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
