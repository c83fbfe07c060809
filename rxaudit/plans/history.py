"""Reports over every export run at once.

A backfill is the single-run plan with the run filter removed: every step is
keyed by ``as_of``, so each run is computed from its own rows, with its own
period, in one job instead of one job per run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.config import STATUS_NO_SHOW
from rxaudit.functions import closed_end, forgiving_name, period_start
from rxaudit.operators.matching import valid_bookings
from rxaudit.operators.similar_names import close_names
from rxaudit.plans import reports
from rxaudit.plans.run import Reconciliation
from rxaudit.sources.storage import saved


def reporting_periods(bookings: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """The period each export run covers, for every run date of either feed."""
    runs = (
        bookings.select(F.col("export_date").alias("as_of"))
        .union(prescriptions.select(F.col("export_date").alias("as_of")))
        .distinct()
    )
    as_of = F.col("as_of")
    return runs.select(
        "as_of",
        period_start(as_of).alias("period_start"),
        closed_end(as_of).alias("closed_end"),
        as_of.alias("period_end"),
    )


def compliance_backfill(rec: Reconciliation) -> DataFrame:
    """Unit compliance of every run, as each run would have reported it."""
    return reports.unit_compliance(rec)


def division_dashboard_history(rec: Reconciliation) -> DataFrame:
    """The division dashboard of every run, with a total row for each run."""
    return reports.division_dashboard(rec)


def unbooked_history(rec: Reconciliation, with_doctor: bool = False) -> DataFrame:
    """The unbooked-prescription worklist of every run."""
    return reports.unbooked_prescriptions(rec, with_doctor)


def unit_compliance_wow(backfill: DataFrame) -> DataFrame:
    """Week-over-week change of unit rates between consecutive Monday runs.

    Monday runs cover a whole week.  A run is compared with the Monday run
    seven days earlier when both are in the backfill; units present in either
    run get a row.
    """
    mondays = backfill.filter(F.dayofweek("as_of") == 2)
    this_week = mondays.select("as_of", "unit", "total", "pct")
    last_week = mondays.select(
        F.date_add("as_of", 7).alias("as_of"),
        "unit",
        F.col("total").alias("prev_total"),
        F.col("pct").alias("prev_pct"),
    )
    paired_runs = (
        this_week.select("as_of")
        .distinct()
        .join(last_week.select("as_of").distinct(), "as_of", "left_semi")
    )
    return (
        this_week.join(last_week, ["as_of", "unit"], "full")
        .join(paired_runs, "as_of", "left_semi")
        .select(
            "as_of",
            "unit",
            "total",
            "pct",
            "prev_total",
            "prev_pct",
            (F.col("pct") - F.col("prev_pct")).alias("delta"),
        )
    )


def worklist_follow_up(unbooked: DataFrame, rec: Reconciliation) -> DataFrame:
    """When a worklisted patient was first seen booked by a later run.

    ``cleared_on`` is the least later run holding a valid booking of the patient
    on or after the prescription day, which is the worklist's own day.  A run can
    clear every day up to its latest booked day, or up to the day before it if
    that is earlier.  With each patient's runs sorted by that limit, latest
    first, the answer is a running minimum: no worklist row is paired with runs.
    """
    booked = (
        valid_bookings(rec.bookings)
        .filter(F.col("patient_key").isNotNull())
        .groupBy("patient_key", F.col("as_of").alias("later_run"))
        .agg(F.max("booking_date").alias("last_booked"))
        .select("patient_key", "later_run", F.least("last_booked", F.date_sub("later_run", 1)).alias("day"))
    )
    keys = ["as_of", "department", "patient_key", "issue_date"]
    listed = unbooked.select(*keys, F.col("issue_date").alias("day"))
    latest_first = Window.partitionBy("patient_key").orderBy(F.desc("day"))
    return (
        listed.unionByName(booked, allowMissingColumns=True)
        .withColumn("cleared_on", F.min("later_run").over(latest_first))
        .filter(F.col("as_of").isNotNull())
        .select(*keys, "cleared_on")
    )


def shortfall_by_cause(rec: Reconciliation) -> DataFrame:
    """Non-compliant patient-days per run, unit and cause.

    ``unmarked``: the patient's booking that day is marked as a no-show;
    ``void``: it was cancelled, moved or has no mark; ``other_day``: the patient
    has a valid booking on another day of the period; else ``no_booking``.
    """
    same_day = rec.first_bookings.select(
        "as_of", "patient_key", F.col("booking_date").alias("issue_date"),
        F.when(F.col("status") == STATUS_NO_SHOW, "unmarked").otherwise("void").alias("same_day"),
    )
    other_day = valid_bookings(rec.bookings).select("as_of", "patient_key", F.lit("other_day").alias("other_day"))
    return (
        reports.closed_prescriptions(rec)
        .filter(~F.col("compliant"))
        .select("as_of", "unit", "patient_key", "issue_date")
        .join(same_day, ["as_of", "patient_key", "issue_date"], "left")
        .join(other_day.distinct(), ["as_of", "patient_key"], "left")
        .groupBy("as_of", "unit", F.coalesce("same_day", "other_day", F.lit("no_booking")).alias("cause"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def misspelt_patient_matches(rec: Reconciliation) -> DataFrame:
    """Unbooked patient-days with a valid booking that day under nearly the same name.

    Names are compared once per day, however many runs cover it.  ``edits`` is 0 where
    only letter case, ё or spacing differ, else 1.  Pairs may be two real people.
    """
    normal = lambda key: forgiving_name(F.col(key))
    # Both sides are stored: their names are compared first, then their runs counted.
    # The bookings also tell which prescriptions are unbooked.
    valid = saved(valid_bookings(rec.bookings).select("as_of", "booking_date", "patient_key", "role"), "booked-names")
    booked = valid.select(
        "as_of", F.col("booking_date").alias("issue_date"), F.col("patient_key").alias("booking_key"),
        normal("patient_key").alias("booked_as"),
    )
    lost = saved(
        reports.closed_prescriptions(replace(rec, bookings=valid))
        .filter(~F.col("compliant"))
        .select("as_of", "issue_date", F.col("patient_key").alias("prescription_key"))
        .distinct()
        .withColumn("prescribed_as", normal("prescription_key")),
        "unbooked-names",
    )
    names = close_names(lost, booked, ["issue_date"], "prescribed_as", "booked_as")
    return (
        lost.join(names, ["issue_date", "prescribed_as"])
        .join(booked, ["as_of", "issue_date", "booked_as"])
        .groupBy("issue_date", "prescription_key", "booking_key", "edits")
        .agg(F.count_distinct("as_of").alias("n_runs"))
        .select("issue_date", "prescription_key", "booking_key", "edits", "n_runs")
    )


def patients_repeatedly_unbooked(unbooked: DataFrame, min_days: int = 3) -> DataFrame:
    """Patients on worklists on at least ``min_days`` distinct issue days."""
    return (
        unbooked.groupBy("patient_key")
        .agg(
            F.count_distinct("issue_date").alias("n_days"),
            F.count_distinct("as_of").alias("n_runs"),
            F.min("issue_date").alias("first_issue"),
            F.max("issue_date").alias("last_issue"),
            F.array_sort(F.collect_set("department")).alias("departments"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def unbooked_by_doctor(unbooked_with_doctor: DataFrame) -> DataFrame:
    """Worklist rows, patients and runs per prescribing doctor."""
    return unbooked_with_doctor.groupBy("doctor_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("patient_key").alias("n_patients"),
        F.count_distinct("as_of").alias("n_runs"),
    )
