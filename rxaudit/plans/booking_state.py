"""Current state of each booking across export runs, and changes of its mark.

A booking is identified by (cabinet_id, patient_raw, appointment_time), text
compared exactly.  Its current row is the one of the latest export; ties go
to the greater source_file, then the greater row_no.  "Latest" is a ``max``
over a struct, an associative and commutative merge, so the state does not
depend on the order runs are merged in and re-merging a file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.config import STATUS_NO_SHOW, SUMMARY_CAPTIONS
from rxaudit.functions import cabinet_id_of_file, is_summary_row, parse_cell_date, parse_cell_timestamp
from rxaudit.sources.keyed_table import merge_into, read_keyed

BOOKING_ID = ["cabinet_id", "patient_raw", "appointment_time"]


def identified_bookings(bookings: DataFrame, captions=SUMMARY_CAPTIONS) -> DataFrame:
    """Booking rows that identify a booking: no caption, patient and time present."""
    return (
        bookings.filter(
            F.col("patient_raw").isNotNull()
            & F.col("appointment_time").isNotNull()
            & ~is_summary_row(F.col("branch"), captions)
        )
        .withColumn("cabinet_id", cabinet_id_of_file(F.col("source_file")))
    )


def _row_struct():
    return F.struct("exported_at", "source_file", "row_no", "status", "export_date")


def booking_file_states(rows: DataFrame) -> DataFrame:
    """Per booking and export file: its latest row, earliest row and statuses.

    This first level shrinks a booking to one row per file before the booking
    itself is grouped, and is the unit an incremental merge adds.
    """
    return rows.groupBy(*BOOKING_ID, "source_file").agg(
        F.max(_row_struct()).alias("latest"),
        F.min(_row_struct()).alias("earliest"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.max(F.col("status").isNull().cast("int")).alias("has_null_status"),
    )


def booking_states(file_states: DataFrame) -> DataFrame:
    """One row per booking from its per-file states."""
    return file_states.groupBy(*BOOKING_ID).agg(
        F.max("latest").alias("latest"),
        F.min("earliest").alias("earliest"),
        F.count(F.lit(1)).alias("n_exports"),
        # Sorted per-file sets repeat across files, so the set of sets stays
        # as small as the status vocabulary however many files hold the booking.
        F.array_distinct(F.flatten(F.collect_set("statuses"))).alias("statuses"),
        F.max("has_null_status").alias("has_null_status"),
    )


def current_bookings(bookings: DataFrame) -> DataFrame:
    """The current-state table: each booking with the row of its latest export."""
    states = booking_states(booking_file_states(identified_bookings(bookings)))
    return states.select(
        *BOOKING_ID,
        F.col("latest.status").alias("status"),
        F.col("latest.source_file").alias("source_file"),
        F.col("latest.row_no").alias("row_no"),
        F.col("latest.exported_at").alias("exported_at"),
        "n_exports",
    )


def current_bookings_with_export_date(bookings: DataFrame) -> DataFrame:
    """Current state plus the export_date of the current row."""
    states = booking_states(booking_file_states(identified_bookings(bookings)))
    return states.select(
        *BOOKING_ID,
        F.col("latest.status").alias("status"),
        F.col("latest.export_date").alias("export_date"),
        F.col("latest.exported_at").alias("exported_at"),
    )


def status_corrections(bookings: DataFrame) -> DataFrame:
    """Bookings seen in two or more files whose status differs among its rows."""
    states = booking_states(booking_file_states(identified_bookings(bookings)))
    n_statuses = F.size("statuses") + F.col("has_null_status")
    return states.filter((F.col("n_exports") >= 2) & (n_statuses >= 2)).select(
        *BOOKING_ID,
        F.col("earliest.status").alias("first_status"),
        F.col("latest.status").alias("last_status"),
        n_statuses.cast("long").alias("n_statuses"),
    )


# A stored booking: the row of its latest export, and the files that hold it.
BOOKING_TABLE_DDL = (
    "cabinet_id string, patient_raw string, appointment_time string, "
    "latest struct<exported_at: timestamp_ntz, source_file: string, row_no: bigint, status: string, export_date: date>, "
    "source_files array<string>"
)


def merge_bookings(bookings: DataFrame, table: str, merge_id: object) -> None:
    """Merge export rows into the stored booking table, in any order and any number of times."""
    rows = identified_bookings(bookings).select(
        *BOOKING_ID,
        F.struct("exported_at", "source_file", "row_no", "status", "export_date").alias("latest"),
        F.array("source_file").alias("source_files"),
    )
    merge_into(rows, table, BOOKING_ID, _one_per_booking, merge_id)


def merge_states(current: DataFrame, bookings: DataFrame) -> DataFrame:
    """The current state ``current`` with export rows merged in, without a stored table.

    ``current`` has the columns of :func:`current_bookings`, ``n_exports`` aside, and
    ``source_files``.  Rows may be merged in any order and any number of times.
    """
    latest = F.struct("exported_at", "source_file", "row_no", "status").alias("latest")
    known = current.select(*BOOKING_ID, latest, "source_files")
    arrived = identified_bookings(bookings).select(*BOOKING_ID, latest, F.array("source_file").alias("source_files"))
    return _one_per_booking(known.unionByName(arrived)).select(
        *BOOKING_ID, "latest.status", "latest.source_file", "latest.row_no", "latest.exported_at",
        F.size("source_files").cast("long").alias("n_exports"), "source_files",
    )


def _one_per_booking(rows: DataFrame) -> DataFrame:
    # A booking is in the few files whose period holds it, and in corrections.
    files = F.array_sort(F.array_distinct(F.flatten(F.collect_set("source_files"))))
    return rows.groupBy(*BOOKING_ID).agg(F.max("latest").alias("latest"), files.alias("source_files"))


def stored_bookings(spark: SparkSession, table: str) -> DataFrame:
    """Current state of every booking in the stored table."""
    return read_keyed(spark, table, BOOKING_TABLE_DDL).select(
        *BOOKING_ID, "latest.status", "latest.source_file", "latest.row_no", "latest.exported_at",
        F.size("source_files").cast("long").alias("n_exports"),
    )


def stored_daily_no_shows(spark: SparkSession, table: str) -> DataFrame:
    """Bookings and past no-shows per cabinet and visit day, by each booking's latest mark."""
    no_show = (F.col("latest.status") == STATUS_NO_SHOW) & (F.col("visit_date") < F.col("latest.export_date"))
    return (
        read_keyed(spark, table, BOOKING_TABLE_DDL)
        .withColumn("visit_date", parse_cell_date(F.col("appointment_time")))
        .filter(F.col("visit_date").isNotNull())
        .groupBy("cabinet_id", "visit_date")
        .agg(F.count(F.lit(1)).alias("n_bookings"), F.count_if(no_show).alias("n_no_shows"))
    )


def booking_lead_time(exports: DataFrame) -> DataFrame:
    """Mean, middle and greatest number of days from creation to visit, per cabinet.

    Exports overlap: rows equal in cabinet, patient, appointment time and creation
    day are one booking.  Caption rows and rows without a patient or a readable
    time are left out; a booking entered after its visit counts as negative.
    """
    bookings = (
        exports.filter(~is_summary_row(F.col("branch")) & (F.col("patient_raw") != ""))
        .select(
            cabinet_id_of_file(F.col("source_file")).alias("cabinet_id"),
            "patient_raw",
            parse_cell_timestamp(F.col("appointment_time")).alias("visit"),
            parse_cell_timestamp(F.col("created")).cast("date").alias("created"),
        )
        .dropna()
        .distinct()
    )
    lead = F.date_diff(F.col("visit").cast("date"), F.col("created"))
    return bookings.groupBy("cabinet_id").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.avg(lead).alias("avg_days"),
        F.median(lead).alias("median_days"),
        F.max(lead).alias("max_days"),
    )
