"""How a run's compliance changes once visit marks that were entered late are known.

Later exports repeat a booking with its newer mark.  Per booking and run only the latest
row counts, so a window over a booking's runs, a few rows each, finds the mark known any
number of days after a run.  No booking is paired with its later exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.config import Presets
from rxaudit.functions import cabinet_id_of_file, whole_percent
from rxaudit.operators.cleaning import booking_role, booking_rows, keep_first, of_cabinets
from rxaudit.plans.booking_state import BOOKING_ID, identified_bookings

DAYS_LATER = (0, 1, 7, 28)


def later_marks(bookings: DataFrame, days: Sequence[int], presets: Presets = Presets()) -> DataFrame:
    """Per booking and run: the booking's latest row within each number of days after the run.

    Columns: as_of, the booking's identity, and ``later_<days>``, a struct that is null
    where no later run holds the booking.
    """
    per_run = (
        identified_bookings(bookings, presets.captions)
        .groupBy(*BOOKING_ID, F.col("export_date").alias("as_of"))
        .agg(F.max(F.struct("exported_at", "source_file", "row_no", "status")).alias("latest"))
    )
    runs = Window.partitionBy(*BOOKING_ID).orderBy(F.unix_date("as_of"))
    return per_run.select(
        "as_of", *BOOKING_ID, *[F.max("latest").over(runs.rangeBetween(1, d)).alias(f"later_{d}") for d in days]
    )


def rate_after_late_marks(
    bookings: DataFrame,
    prescriptions: DataFrame,
    cabinets: DataFrame,
    days_later: Sequence[int] = DAYS_LATER,
    presets: Presets = Presets(),
) -> DataFrame:
    """Unit compliance of every run with the marks known some days after it.

    ``prescriptions`` are cleaned patient-days.  The run's own rows decide which booking
    counts for a patient and day; only its mark is brought up to date.  Results that would
    need exports after the last one are left out.
    """
    later = [d for d in days_later if d > 0]
    rows = booking_rows(bookings, cabinets, captions=presets.captions, extra=("patient_raw", "appointment_time"))
    first = keep_first(
        rows, ["as_of", "patient_key", "booking_date"], ["source_file", "row_no"],
        ["status", "patient_raw", "appointment_time"],
    ).withColumn("cabinet_id", cabinet_id_of_file(F.col("source_file")))
    marks = later_marks(of_cabinets(bookings, cabinets), later, presets)

    def counts_as_valid(days: int):
        own = F.col("status")
        known = own if days == 0 else F.when(F.col(f"later_{days}").isNull(), own).otherwise(F.col(f"later_{days}.status"))
        return F.coalesce(booking_role(known, presets) == "valid", F.lit(False)).alias(f"valid_{days}")

    booked = first.join(marks, ["as_of", *BOOKING_ID], "left").select(
        "as_of", "patient_key", F.col("booking_date").alias("issue_date"), *[counts_as_valid(d) for d in days_later]
    )
    counts = (
        prescriptions.filter(F.col("issue_date") < F.col("as_of"))
        .join(booked, ["as_of", "patient_key", "issue_date"], "left")
        .groupBy("as_of", "unit")
        .agg(F.count(F.lit(1)).alias("total"), *[F.count_if(f"valid_{d}").alias(f"n_{d}") for d in days_later])
    )
    per_days = F.array(*[F.struct(F.lit(d).alias("days_later"), F.col(f"n_{d}").alias("compliant")) for d in days_later])
    last_export = bookings.select(F.max("export_date")).scalar()
    return (
        counts.select("as_of", "unit", "total", F.inline(per_days))
        .filter(F.date_add("as_of", F.col("days_later")) <= last_export)
        .select(
            "as_of", "days_later", "unit", "total", "compliant",
            whole_percent(F.col("compliant"), F.col("total")).alias("pct"),
        )
    )
