"""Export files as streams, and the sinks the streaming jobs write to.

Export files land in a folder as they are produced; Structured Streaming's
file source picks them up in arrival order and records its progress in the
query's checkpoint, so a restarted job resumes after the last committed batch.

The sink here is idempotent per micro-batch: a batch writes only into
folders named by its batch id, replacing them, so a batch that is replayed
after a failure rewrites the same rows instead of adding them twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

BOOKINGS_DDL = (
    "source_file string, row_no long, export_date date, exported_at timestamp_ntz, "
    "branch string, cabinet string, patient_raw string, appointment_time string, status string"
)
PRESCRIPTIONS_DDL = (
    "source_file string, row_no long, export_date date, exported_at timestamp_ntz, "
    "serial_no string, issue_date string, doctor_name string, snils string, "
    "patient_name string, category_code string, address string, drug string, quantity double"
)


def file_stream(
    spark: SparkSession, folder: str, ddl: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet export files under ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(ddl).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything that has arrived, in micro-batches, then stop; return the ended query.

    ``availableNow`` keeps the incremental semantics (and the checkpoint), so
    the same job can run on a schedule or, with another trigger, continuously.
    """
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_or_none(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException:
        return None


ROWS_A_TASK = 500_000


def dealt_by(rows: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """``n`` rows dealt out by their keys, in as many parts as keep each one small."""
    parts = n // ROWS_A_TASK + 1
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys) if parts > usual else rows.repartition(*keys)


def append_once(
    path: str,
    keys: Sequence[str],
    ddl: str,
    partition_by: Sequence[str] = (),
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending rows whose key was never landed.

    Rows are de-duplicated within the batch and against earlier batches; of those
    only the partitions of the export runs in the batch are read back.  The batch writes into ``batch_id=<id>`` partitions
    with dynamic overwrite, so a replayed batch replaces its own output.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch) if prepare else batch
        # Parquet files know their row counts, so counting a batch reads no rows.
        rows = dealt_by(rows, keys, batch.count()).dropDuplicates(list(keys))
        landed = read_or_none(spark, path, ddl + ", batch_id long")
        if landed is not None:
            # A batch holds a few runs; as literals they prune the partitions.
            runs = [row["export_date"] for row in batch.select("export_date").distinct().collect()]
            earlier = landed.filter((F.col("batch_id") < batch_id) & F.col("export_date").isin(runs))
            rows = rows.join(earlier.select(*keys), list(keys), "left_anti")
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, "export_date", "batch_id")
            .parquet(path)
        )

    return on_batch


def read_landed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Rows landed by ``append_once`` with the columns of ``ddl``."""
    names = spark.createDataFrame([], ddl).columns
    landed = read_or_none(spark, path, ddl + ", batch_id long")
    if landed is None:
        return spark.createDataFrame([], ddl)
    return landed.select(*names)
