"""The three matches between cleaned prescriptions and cleaned bookings.

All are equi-joins on the run and the patient key (and the day, where the
match is per day).  The booking side is unique per key after keep-first, so
no join multiplies prescription rows, and the hot placeholder patient of the
booking feed is at most one row per run and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.filter(F.col("role") == "valid")


def past_no_shows(bookings: DataFrame) -> DataFrame:
    return bookings.filter(F.col("role") == "no_show")


def flag_compliant(prescriptions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Adds ``compliant``: a valid booking exists for the patient that day."""
    hits = valid_bookings(bookings).select(
        "as_of",
        "patient_key",
        F.col("booking_date").alias("issue_date"),
        F.lit(True).alias("compliant"),
    )
    return prescriptions.join(hits, ["as_of", "patient_key", "issue_date"], "left").withColumn(
        "compliant", F.coalesce(F.col("compliant"), F.lit(False))
    )


def unmatched_by_person(prescriptions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Prescriptions whose patient has no valid booking on any day of the run.

    Only the name is compared, so namesakes clear each other.  The cleared
    names are made distinct first, which Spark does map-side.
    """
    cleared = valid_bookings(bookings).select("as_of", "patient_key").distinct()
    return prescriptions.join(cleared, ["as_of", "patient_key"], "left_anti")


def match_person_day(bookings: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Past no-shows paired with every same-day prescription, any department."""
    rx = prescriptions.select(
        "as_of",
        "patient_key",
        F.col("issue_date").alias("booking_date"),
        F.col("department").alias("rx_department"),
        F.col("unit").alias("rx_unit"),
    )
    return past_no_shows(bookings).join(rx, ["as_of", "patient_key", "booking_date"], "inner")
