"""Streaming jobs over arriving export files.

* Landing jobs append each (source_file, row_no) once, whatever is
  re-delivered or replayed.
* Current-state jobs merge each batch into a stored table, of which only the
  touched parts are rewritten; the streaming query itself keeps no state.
* Cleaned bookings keep the first row per patient and day as streaming state,
  which a watermark on the run date drops once later runs arrive.
* Per-run jobs land both feeds and recompute only the export runs touched by
  a micro-batch, replacing those runs' partitions of the result, which both
  adds new rows and withdraws rows a later file cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxaudit.operators.cleaning import BOOKING_PAYLOAD, assign_booking_roles, booking_rows, keep_first
from rxaudit.plans import reports
from rxaudit.plans.booking_state import merge_bookings, stored_bookings, stored_daily_no_shows
from rxaudit.plans.run import Reconciliation
from rxaudit.sources.keyed_table import merge_into, read_keyed
from rxaudit.sources.manifest import tag_units, unit_hierarchy
from rxaudit.sources.storage import saved
from rxaudit.sources.tables import Frames
from rxaudit.streaming.files import (
    BOOKINGS_DDL,
    PRESCRIPTIONS_DDL,
    append_once,
    file_stream,
    read_landed,
    read_or_none,
    run_until_caught_up,
)

ROW_KEY = ["source_file", "row_no"]
LANDED_PRESCRIPTIONS_DDL = "department string, unit string, " + PRESCRIPTIONS_DDL
SHEET_ROW_DDL = (
    "table string, source_file string, row_no long, export_date date, "
    "exported_at timestamp_ntz, n long"
)
BACKFILL_DDL = "as_of date, unit string, total long, compliant long, pct long"
ALERTS_DDL = (
    "as_of date, department string, unit string, issue_date date, snils string, patient_key string"
)


# ---------------------------------------------------------------- landing


def land_bookings(
    spark: SparkSession, arrivals: str, landing: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Land arriving booking files, each sheet row once; return the landing table."""
    stream = file_stream(spark, arrivals, BOOKINGS_DDL, max_files)
    run_until_caught_up(stream, append_once(landing, ROW_KEY, BOOKINGS_DDL), checkpoint)
    return read_landed(spark, landing, BOOKINGS_DDL)


PRESCRIPTION_COLUMNS = [c.split()[0] for c in PRESCRIPTIONS_DDL.split(", ")]


def _tagger(manifest: DataFrame):
    units = unit_hierarchy(manifest)

    def prepare(batch: DataFrame) -> DataFrame:
        return tag_units(batch, units).select("department", "unit", *PRESCRIPTION_COLUMNS)

    return prepare


def land_prescriptions(
    spark: SparkSession,
    arrivals: str,
    manifest: DataFrame,
    landing: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Land arriving prescription files of manifest units, by department."""
    stream = file_stream(spark, arrivals, PRESCRIPTIONS_DDL, max_files)
    sink = append_once(
        landing, ROW_KEY, LANDED_PRESCRIPTIONS_DDL, ("department",), prepare=_tagger(manifest)
    )
    run_until_caught_up(stream, sink, checkpoint)
    return read_landed(spark, landing, LANDED_PRESCRIPTIONS_DDL)


# ---------------------------------------------------------------- current state


def _merge_bookings(spark: SparkSession, arrivals: str, table: str, checkpoint: str, max_files: int | None) -> None:
    stream = file_stream(spark, arrivals, BOOKINGS_DDL, max_files)
    run_until_caught_up(stream, lambda batch, batch_id: merge_bookings(batch, table, batch_id), checkpoint)


def booking_status(
    spark: SparkSession, arrivals: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Merge arriving export files into the stored booking table; return its current state."""
    _merge_bookings(spark, arrivals, table, checkpoint, max_files)
    return stored_bookings(spark, table)


def daily_no_shows(
    spark: SparkSession, arrivals: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Past no-shows per cabinet and visit day, following every later mark.

    The counts are those of the stored booking table, so a file that marks a no-show as
    attended lowers them.
    """
    _merge_bookings(spark, arrivals, table, checkpoint, max_files)
    return stored_daily_no_shows(spark, table)


def _one_per_sheet_row(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table", *ROW_KEY).agg(
        F.min("export_date").alias("export_date"), F.min("exported_at").alias("exported_at"), F.sum("n").alias("n")
    )


def export_file_monitor(
    spark: SparkSession,
    booking_arrivals: str,
    prescription_arrivals: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Per arriving export file: run, export time, rows and distinct sheet rows.

    The stored table counts how often each sheet row was delivered, so that no file has to
    fit a task, however large it is.
    """

    def files_of(folder: str, ddl: str, name: str) -> DataFrame:
        return file_stream(spark, folder, ddl, max_files).select(
            F.lit(name).alias("table"), *ROW_KEY, "export_date", "exported_at", F.lit(1).cast("long").alias("n")
        )

    rows = files_of(booking_arrivals, BOOKINGS_DDL, "bookings").unionByName(
        files_of(prescription_arrivals, PRESCRIPTIONS_DDL, "prescriptions")
    )
    merge = lambda batch, batch_id: merge_into(batch, table, ["table", *ROW_KEY], _one_per_sheet_row, batch_id)
    run_until_caught_up(rows, merge, checkpoint)
    return (
        read_keyed(spark, table, SHEET_ROW_DDL)
        .groupBy("table", "source_file")
        .agg(
            F.min("export_date").alias("export_date"),
            F.min("exported_at").alias("exported_at"),
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
    )


# ---------------------------------------------------------------- cleaned bookings

PATIENT_DAY = ["as_of", "patient_key", "booking_date"]
FIRST_BOOKING_DDL = (
    "as_of date, patient_key string, booking_date date, first struct<source_file: string, row_no: bigint, "
    "branch: string, cabinet: string, appointment_ts: timestamp_ntz, status: string>"
)


def first_booking_changes(stream: DataFrame, cabinets: DataFrame, open_for: str = "12 hours") -> DataFrame:
    """The first booking row per run, patient and day, as it stands after each micro-batch.

    A run is finished, and its state dropped, once a run has arrived whose date is more than
    ``open_for`` later.  Files of finished runs are ignored.
    """
    timed = stream.withColumn("run_time", F.col("export_date").cast("timestamp")).withWatermark("run_time", open_for)
    rows = booking_rows(timed, cabinets, extra=("run_time",))
    kept = keep_first(rows, ["run_time", *PATIENT_DAY], ["source_file", "row_no"], BOOKING_PAYLOAD)
    return kept.select(*PATIENT_DAY, F.struct("source_file", "row_no", *BOOKING_PAYLOAD).alias("first"))


def merge_cleaned_bookings(
    spark: SparkSession,
    arrivals: str,
    cabinets: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    parts: int = 8,
) -> StreamingQuery:
    """Bring the stored table of first bookings up to date with the files that have arrived.

    Each run has ``parts`` parts in the table, which must stay the same; small runs need one.
    """
    changes = first_booking_changes(file_stream(spark, arrivals, BOOKINGS_DDL, max_files), cabinets)
    earliest = lambda rows: rows.groupBy(*PATIENT_DAY).agg(F.min("first").alias("first"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Stored first: the batch must run once, and only once, for its state to move on.
        merge_into(saved(batch, "first-bookings"), table, PATIENT_DAY, earliest, batch_id, parts, apart="as_of")

    return run_until_caught_up(changes, on_batch, checkpoint, output_mode="update")


def cleaned_bookings(spark: SparkSession, table: str) -> DataFrame:
    """One row per run, patient and day with its role, from the stored first bookings.

    First rows with a void mark stay in the table, where they hide later rows of that day.
    """
    return assign_booking_roles(read_keyed(spark, table, FIRST_BOOKING_DDL).select(*PATIENT_DAY, "first.*"))


# ---------------------------------------------------------------- per-run results


def _both_feeds(spark: SparkSession, arrivals: str, max_files: int | None) -> DataFrame:
    """Files of both feeds, tagged by the folder of ``arrivals`` they came from."""
    bookings = file_stream(spark, f"{arrivals}/bookings", BOOKINGS_DDL, max_files)
    prescriptions = file_stream(spark, f"{arrivals}/prescriptions", PRESCRIPTIONS_DDL, max_files)
    return bookings.withColumn("feed", F.lit("bookings")).unionByName(
        prescriptions.withColumn("feed", F.lit("prescriptions")), allowMissingColumns=True
    )


def _per_run_sink(
    landing_root: str,
    out: str,
    cabinets: DataFrame,
    manifest: DataFrame,
    report,
    columns: list[str],
    prescription_payload: tuple[str, ...] = (),
):
    """foreachBatch: land both feeds, recompute the touched runs, replace them.

    Besides the unit, the report reads only ``prescription_payload`` of what a cleaned row can carry.
    """
    bookings_landing = f"{landing_root}/bookings"
    prescriptions_landing = f"{landing_root}/prescriptions"
    land_b = append_once(bookings_landing, ROW_KEY, BOOKINGS_DDL)
    land_p = append_once(prescriptions_landing, ROW_KEY, PRESCRIPTIONS_DDL)
    booking_cols = [c.split()[0] for c in BOOKINGS_DDL.split(", ")]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read again for each use and not cached: its files are compressed, and
        # one task would read its whole part of them unpacked.
        land_b(batch.filter(F.col("feed") == "bookings").select(*booking_cols), batch_id)
        land_p(batch.filter(F.col("feed") == "prescriptions").select(*PRESCRIPTION_COLUMNS), batch_id)
        # A batch touches a few runs; as literals they prune the landing partitions.
        dates = [row["export_date"] for row in batch.select("export_date").distinct().collect()]
        runs = spark.createDataFrame([(date,) for date in dates], "as_of date")
        touched = F.col("export_date").isin(dates)
        feeds = Frames(
            bookings=read_landed(spark, bookings_landing, BOOKINGS_DDL).filter(touched),
            prescriptions=read_landed(spark, prescriptions_landing, PRESCRIPTIONS_DDL).filter(touched),
            cabinets=cabinets,
            unit_manifest=manifest,
        )
        cleaned = Reconciliation.build(
            spark, feeds, None, booking_payload=(), prescription_payload=prescription_payload
        )
        result = report(cleaned).select(*columns)
        # One marker row per touched run, so a run whose result became empty
        # still has its partition replaced.
        markers = runs.select(
            "as_of", *[F.lit(None).alias(c) for c in columns if c != "as_of"]
        ).withColumn("_present", F.lit(False))
        (
            result.withColumn("_present", F.lit(True))
            .unionByName(markers)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(out)
        )

    return on_batch


def _read_per_run(spark: SparkSession, out: str, ddl: str) -> DataFrame:
    names = spark.createDataFrame([], ddl).columns
    table = read_or_none(spark, out, ddl + ", _present boolean")
    if table is None:
        return spark.createDataFrame([], ddl)
    return table.filter(F.col("_present")).select(*names)


def compliance_per_run(
    spark: SparkSession,
    arrivals: str,
    cabinets: DataFrame,
    manifest: DataFrame,
    work: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Unit compliance per export run, kept current as files of both feeds arrive."""
    stream = _both_feeds(spark, arrivals, max_files)
    out = f"{work}/result"
    sink = _per_run_sink(
        f"{work}/landing", out, cabinets, manifest, reports.unit_compliance,
        ["as_of", "unit", "total", "compliant", "pct"],
    )
    run_until_caught_up(stream, sink, checkpoint)
    return _read_per_run(spark, out, BACKFILL_DDL)


def unbooked_alerts(
    spark: SparkSession,
    arrivals: str,
    cabinets: DataFrame,
    manifest: DataFrame,
    work: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Unbooked-prescription alerts per run; later booking files withdraw them."""
    stream = _both_feeds(spark, arrivals, max_files)
    out = f"{work}/result"
    sink = _per_run_sink(
        f"{work}/landing", out, cabinets, manifest, reports.unbooked_prescriptions,
        ["as_of", "department", "unit", "issue_date", "snils", "patient_key"],
        prescription_payload=("snils",),
    )
    run_until_caught_up(stream, sink, checkpoint)
    return _read_per_run(spark, out, ALERTS_DDL)
