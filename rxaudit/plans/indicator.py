"""The official rating indicator: prescriptions issued through the cabinets, per month.

The weekly reports count patient-days as each run saw them.  The indicator counts every
prescription once, by its latest export, against the bookings' final visit marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.config import STATUS_NO_SHOW, Presets
from rxaudit.functions import (
    booking_person_key,
    parse_cell_date,
    parse_cell_timestamp,
    prescription_person_key,
    rating_points,
    whole_percent,
)
from rxaudit.operators.cleaning import in_scope_cabinets
from rxaudit.plans.booking_state import current_bookings
from rxaudit.sources.manifest import tag_units


def latest_prescriptions(prescriptions: DataFrame, units: DataFrame) -> DataFrame:
    """One row per prescription of a listed unit, as its latest export has it.

    Columns: unit, patient_key, day.  Rows exported again change nothing.
    """
    latest = F.max(F.struct("exported_at", "source_file", "row_no", "unit", "patient_name", "issue_date"))
    kept = tag_units(prescriptions, units).groupBy("serial_no").agg(latest.alias("row"))
    return kept.select(
        "row.unit",
        prescription_person_key(F.col("row.patient_name")).alias("patient_key"),
        parse_cell_date(F.col("row.issue_date")).alias("day"),
    )


def attended_days(bookings: DataFrame, cabinets: DataFrame, presets: Presets = Presets()) -> DataFrame:
    """(patient_key, day) of all bookings in the offices whose last mark is neither void nor a no-show."""
    lost = (STATUS_NO_SHOW, *presets.void_statuses)
    return (
        current_bookings(bookings)
        .join(in_scope_cabinets(cabinets), "cabinet_id", "left_semi")
        .filter(~F.col("status").isin(*lost))
        .select(
            booking_person_key(F.col("patient_raw")).alias("patient_key"),
            parse_cell_timestamp(F.col("appointment_time")).cast("date").alias("day"),
        )
        .dropna()
        .distinct()
    )


def monthly_rating_indicator(
    bookings: DataFrame, prescriptions: DataFrame, cabinets: DataFrame, units: DataFrame, presets: Presets = Presets()
) -> DataFrame:
    """Share of prescriptions issued through the cabinets per month and unit, and of all units.

    Days from the latest export on are left out, as their bookings may still change.  A
    prescription without a patient name counts in the total only.
    """
    last_export = prescriptions.select(F.max("export_date")).scalar()
    issued = latest_prescriptions(prescriptions, units).filter(F.col("day") < last_export)
    hits = attended_days(bookings, cabinets, presets).withColumn("hit", F.lit(True))
    monthly = issued.join(hits, ["patient_key", "day"], "left").withColumn("month", F.trunc("day", "month"))
    counts = monthly.groupingSets([["month", "unit"], ["month"]], "month", "unit").agg(
        F.grouping("unit").alias("all_units"), F.count(F.lit(1)).alias("total"), F.count("hit").alias("in_cabinet")
    )
    pct = whole_percent(F.col("in_cabinet"), F.col("total"))
    return counts.select(
        "month", F.when(F.col("all_units") == 1, presets.total_label).otherwise(F.col("unit")).alias("unit"),
        "total", "in_cabinet", pct.alias("pct"), rating_points(pct).alias("points"),
    )
