"""What became of every exported row: used in the rate, or dropped and why.

Each row gets the first outcome that applies.  Rows that reach keep-first are grouped by
their patient and day, all others by their reason, in one aggregate that Spark combines
before the shuffle.  One group then tells how many rows it held and which one was kept, so
no row is joined back to its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.config import Presets
from rxaudit.functions import (
    booking_person_key,
    cabinet_id_of_file,
    file_stem,
    in_period,
    is_summary_row,
    parse_cell_date,
    parse_cell_timestamp,
    prescription_person_key,
)
from rxaudit.operators.cleaning import booking_role, in_scope_cabinets, scope_runs


def booking_groups(bookings: DataFrame, cabinets: DataFrame, as_of=None, presets: Presets = Presets()) -> DataFrame:
    """Booking rows by run and drop reason, or by patient and day where none applies.

    Columns: as_of, dropped, patient_key, booking_date, n_rows, role (of the kept row).
    """
    scope = in_scope_cabinets(cabinets).withColumn("wanted", F.lit(True))
    rows = (
        scope_runs(bookings, as_of)
        .withColumn("cabinet_id", cabinet_id_of_file(F.col("source_file")))
        .join(scope, "cabinet_id", "left")
        .withColumn("patient_key", booking_person_key(F.col("patient_raw")))
        .withColumn("booking_date", parse_cell_timestamp(F.col("appointment_time")).cast("date"))
    )
    dropped = (
        F.when(F.col("wanted").isNull(), "out_of_scope")
        .when(is_summary_row(F.col("branch"), presets.captions), "caption")
        .when(F.col("patient_key").isNull(), "no_key")
        .when(F.col("booking_date").isNull(), "bad_time")
        .when(~in_period(F.col("booking_date"), F.col("as_of")), "out_of_period")
    )
    groups = _grouped(rows, dropped, ["patient_key", "booking_date"], ["source_file", "row_no", "status"])
    return groups.withColumn("role", booking_role(F.col("kept.status"), presets)).drop("kept")


def prescription_groups(prescriptions: DataFrame, units: DataFrame, as_of=None) -> DataFrame:
    """Prescription rows by run and drop reason, or by department, patient and issue day.

    Columns: as_of, dropped, department, patient_key, issue_date, n_rows, unit (of the kept
    row).  ``units`` names each unit once.
    """
    rows = (
        scope_runs(prescriptions, as_of)
        .withColumn("unit", file_stem(F.col("source_file")))
        .join(units.select("unit", "department", "unit_pos"), "unit", "left")
        .withColumn("patient_key", prescription_person_key(F.col("patient_name")))
        .withColumn("issue_date", parse_cell_date(F.col("issue_date")))
    )
    dropped = (
        F.when(F.col("unit_pos").isNull(), "unknown_unit")
        .when(F.col("patient_key").isNull(), "no_key")
        .when(F.col("issue_date").isNull(), "bad_date")
        .when(~in_period(F.col("issue_date"), F.col("as_of")), "out_of_period")
    )
    groups = _grouped(
        rows, dropped, ["department", "patient_key", "issue_date"], ["unit_pos", "source_file", "row_no", "unit"]
    )
    return groups.withColumn("unit", F.col("kept.unit")).drop("kept")


def _grouped(rows: DataFrame, dropped: Column, keys: list[str], first: list[str]) -> DataFrame:
    """Count rows per reason, or per key with the first row in the order of ``first``."""
    used = F.col("dropped").isNull()
    return (
        rows.withColumn("dropped", dropped)
        .groupBy("as_of", "dropped", *[F.when(used, F.col(k)).alias(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(F.struct(*first)).alias("kept"))
    )


def flag_groups(prescriptions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``compliant`` to prescription groups: a valid booking exists for the patient that day."""
    hits = bookings.filter(F.col("dropped").isNull() & (F.col("role") == "valid")).select(
        "as_of", "patient_key", F.col("booking_date").alias("issue_date"), F.lit(True).alias("hit")
    )
    return prescriptions.join(hits, ["as_of", "patient_key", "issue_date"], "left").withColumn(
        "compliant", F.col("hit").isNotNull()
    ).drop("hit")


def closed_groups(flagged: DataFrame) -> DataFrame:
    """The groups that the rate counts: used, and issued before the run day."""
    return flagged.filter(F.col("dropped").isNull() & (F.col("issue_date") < F.col("as_of")))


def row_accounting(bookings: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows per run, feed and outcome; they add up to the rows that the run exported."""
    issued = (
        F.when(F.col("issue_date") == F.col("as_of"), "open")
        .when(F.col("compliant"), "compliant")
        .otherwise("noncompliant")
    )
    return _outcomes(bookings, "bookings", F.coalesce("role", F.lit("void"))).unionByName(
        _outcomes(flagged, "prescriptions", issued)
    )


def _outcomes(groups: DataFrame, feed: str, of_kept: Column) -> DataFrame:
    used = F.col("dropped").isNull()
    parts = F.array(
        F.struct(F.coalesce("dropped", of_kept).alias("outcome"), F.when(used, 1).otherwise(F.col("n_rows")).alias("n")),
        F.struct(F.lit("not_first").alias("outcome"), F.when(used, F.col("n_rows") - 1).otherwise(0).alias("n")),
    )
    return (
        groups.select("as_of", F.inline(parts))
        .filter("n > 0")
        .groupBy("as_of", F.lit(feed).alias("feed"), "outcome")
        .agg(F.sum("n").alias("n_rows"))
    )
