"""Reports over a Reconciliation; every result keeps the ``as_of`` run key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.config import STATUS_NO_SHOW, STATUS_PLANNED, TOTAL_LABEL, Presets
from rxaudit.functions import (
    appointment_label,
    least_count_for_percent,
    next_band,
    rating_points,
    whole_percent,
)
from rxaudit.operators.matching import (
    flag_compliant,
    match_person_day,
    unmatched_by_person,
    valid_bookings,
)
from rxaudit.operators.summary import count_matches, dashboard_display, regroup_by_division
from rxaudit.plans.run import Reconciliation


def closed_prescriptions(rec: Reconciliation) -> DataFrame:
    """Prescription patient-days before the run day, flagged ``compliant``.

    The run day itself is left out: prescriptions may still be issued later
    that day.
    """
    closed = rec.prescriptions.filter(F.col("issue_date") < F.col("as_of"))
    return flag_compliant(closed, rec.bookings)


def compliance_by(rec: Reconciliation, by: Sequence[str]) -> DataFrame:
    """Closed patient-days, compliant ones and the percent per run and group."""
    return count_matches(closed_prescriptions(rec), ["as_of", *by])


def unit_compliance(rec: Reconciliation) -> DataFrame:
    """Per unit: closed patient-days, those with a same-day valid booking, percent."""
    return compliance_by(rec, ["unit"]).select("as_of", "unit", "total", "compliant", "pct")


def unit_compliance_by_cabinet_branch(rec: Reconciliation) -> DataFrame:
    """Compliant patient-days per unit and branch of the booking that made them so.

    ``total`` counts all closed patient-days of the unit.  Counts per unit and
    branch come first, so the window sums a few rows per unit only.
    """
    branch = valid_bookings(rec.bookings).select(
        "as_of", "patient_key", F.col("booking_date").alias("issue_date"), "branch", F.lit(1).alias("hit")
    )
    closed = rec.prescriptions.filter(F.col("issue_date") < F.col("as_of"))
    counts = (
        closed.join(branch, ["as_of", "patient_key", "issue_date"], "left")
        .groupBy("as_of", "unit", "branch", "hit")
        .agg(F.count(F.lit(1)).alias("compliant"))
        .withColumn("total", F.sum("compliant").over(Window.partitionBy("as_of", "unit")))
    )
    return counts.filter(F.col("hit").isNotNull()).select(
        "as_of", "unit", "branch", "total", "compliant", whole_percent(F.col("compliant"), F.col("total")).alias("pct")
    )


def noncompliant_prescriptions(rec: Reconciliation) -> DataFrame:
    """The closed patient-days without a same-day valid booking."""
    return closed_prescriptions(rec).filter(~F.col("compliant")).select(
        "as_of", "department", "unit", "issue_date", "patient_key", "snils"
    )


def unbooked_prescriptions(rec: Reconciliation, with_doctor: bool = False) -> DataFrame:
    """Run-day prescriptions whose patient has no valid booking in the period."""
    today = rec.prescriptions.filter(F.col("issue_date") == F.col("as_of"))
    extra = ["doctor_name"] if with_doctor else []
    return unmatched_by_person(today, rec.bookings).select(
        "as_of", "department", "unit", "issue_date", "snils", "patient_key", *extra
    )


def unmarked_attendance(rec: Reconciliation) -> DataFrame:
    """Past no-shows with a same-day prescription: attendance not recorded.

    One row per (no-show, prescription) pair; equal rows are kept.
    """
    return match_person_day(rec.bookings, rec.prescriptions).select(
        "as_of",
        "branch",
        "cabinet",
        "patient_key",
        appointment_label(F.col("appointment_ts")).alias("appointment_label"),
    )


def unmarked_attendance_by_cabinet(rec: Reconciliation) -> DataFrame:
    return (
        unmarked_attendance(rec)
        .groupBy("as_of", "branch", "cabinet")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("patient_key").alias("n_patients"),
        )
    )


def division_dashboard(rec: Reconciliation, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Unit counts summed per division, plus the organisation total."""
    return regroup_by_division(unit_compliance(rec), rec.runs, total_label)


def division_dashboard_display(rec: Reconciliation) -> DataFrame:
    return dashboard_display(division_dashboard(rec), rec.runs)


def rating(rec: Reconciliation) -> DataFrame:
    """Rating points of every unit and every division row, total included."""
    units = unit_compliance(rec).select(
        "as_of", F.lit("unit").alias("level"), F.col("unit").alias("name"), "pct"
    )
    divisions = division_dashboard(rec).select(
        "as_of", F.lit("division").alias("level"), F.col("division").alias("name"), "pct"
    )
    return units.unionByName(divisions).withColumn("points", rating_points(F.col("pct")))


def rate_recovery_plan(rec: Reconciliation) -> DataFrame:
    """Fewest extra compliant patient-days lifting each unit to the next band.

    Solved in closed form per unit (see ``least_count_for_percent``) rather than
    by trying every count.
    """
    units = unit_compliance(rec).withColumn("points", rating_points(F.col("pct")))
    nxt_points, nxt_edge = next_band(F.col("points"))
    needed_total = least_count_for_percent(nxt_edge, F.col("total"))
    needed = F.greatest(needed_total - F.col("compliant"), F.lit(0))
    return units.select(
        "as_of",
        "unit",
        "pct",
        "points",
        nxt_points.alias("next_points"),
        F.when(nxt_edge.isNotNull() & (needed_total <= F.col("total")), needed)
        .cast("long")
        .alias("needed"),
    )


def planned_visits(rec: Reconciliation) -> DataFrame:
    """Valid bookings relabelled as planned: visits still ahead on the run day."""
    return valid_bookings(rec.bookings).filter(F.col("status") == STATUS_PLANNED).select(
        "as_of", "cabinet", "branch", "patient_key", "booking_date", "appointment_ts"
    )


def cabinet_no_show_rates(rec: Reconciliation) -> DataFrame:
    """No-show share per cabinet over the closed days, after keep-first."""
    closed = rec.first_bookings.filter(F.col("booking_date") < F.col("as_of"))
    return (
        closed.groupBy("as_of", "cabinet")
        .agg(
            F.count(F.lit(1)).alias("n_bookings"),
            F.count_if(F.col("status") == STATUS_NO_SHOW).alias("n_no_shows"),
        )
        .withColumn("pct", whole_percent(F.col("n_no_shows"), F.col("n_bookings")))
    )


def hidden_attendance(rec: Reconciliation, presets: Presets = Presets()) -> DataFrame:
    """Patient-days whose kept first row is void while a later row is not.

    One aggregate per patient-day, combined map-side: the first row overall and
    the first row with a non-void status, both by (source_file, row_no).
    """
    status = F.col("status")
    void = status.isNull() | status.isin(*presets.void_statuses)
    order = F.struct("source_file", "row_no", "status")
    agg = rec.booking_rows.groupBy("as_of", "patient_key", "booking_date").agg(
        F.min(order).alias("first"),
        F.min(F.when(~void, order)).alias("first_valid"),
    )
    first_status = F.col("first.status")
    first_void = first_status.isNull() | first_status.isin(*presets.void_statuses)
    return agg.filter(first_void & F.col("first_valid").isNotNull()).select(
        "as_of",
        "patient_key",
        "booking_date",
        first_status.alias("kept_status"),
        F.col("first_valid.status").alias("later_status"),
    )


def cross_department_patient_days(rec: Reconciliation) -> DataFrame:
    """Patient-days counted in two or more departments."""
    return (
        rec.prescriptions.groupBy("as_of", "patient_key", "issue_date")
        .agg(
            F.count(F.lit(1)).alias("n_departments"),
            F.array_sort(F.collect_set("department")).alias("departments"),
        )
        .filter(F.col("n_departments") >= 2)
    )
