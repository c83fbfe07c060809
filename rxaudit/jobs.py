"""Job entry points: each takes a SparkSession and the folder of landing tables.

Single-run jobs take ``as_of`` (default: the run of 2024-03-04) and return the
report without the run key; history jobs cover every export run at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.config import DEFAULT_AS_OF
from rxaudit.functions import as_date
from rxaudit.operators.summary import count_matches
from rxaudit.plans import (
    accounting, booking_state, history, identity, indicator, late_marks, patient_summaries, quality, reports, risk,
    weekly,
)
from rxaudit.plans.run import Reconciliation
from rxaudit.sources import cells, raw_exports, register, workbooks
from rxaudit.sources.manifest import unit_hierarchy as _unit_hierarchy
from rxaudit.sources.storage import new_output, output_path, read_table_as, saved, write_table
from rxaudit.sources.tables import Feeds

DISPLAY_DDL = "as_of date, position int, division string, value string"
BACKFILL_DDL = "as_of date, unit string, total long, compliant long, pct long"
ACCOUNTING_DDL = "as_of date, feed string, outcome string, n_rows long"
QUARANTINE_DDL = "source_file string, row_no long, reason string"
BOOKING_EXPORT_DDL = (
    "source_file string, row_no long, branch string, cabinet string, patient_raw string, "
    "appointment_time string, status string"
)
PRESCRIPTION_EXPORT_DDL = (
    "department string, unit string, unit_pos int, source_file string, row_no long, "
    "serial_no string, issue_date string, doctor_name string, snils string, "
    "patient_name string, category_code string, address string, drug string, quantity string"
)


def _run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, **kw) -> Reconciliation:
    return Reconciliation.build(spark, Feeds(spark, data_dir), as_of, **kw)


def _history(spark: SparkSession, data_dir: str, **kw) -> Reconciliation:
    return Reconciliation.build(spark, Feeds(spark, data_dir), None, **kw)


# Payloads of the kept rows per report: only what the report reads travels
# through the keep-first shuffle and is read from the scan.
LEAN = {"booking_payload": (), "prescription_payload": ()}
WITH_SNILS = {"booking_payload": (), "prescription_payload": ("snils",)}
WITH_SLOT = {"booking_payload": ("branch", "cabinet", "appointment_ts"), "prescription_payload": ()}


def _drop_run_key(df: DataFrame) -> DataFrame:
    return df.drop("as_of")


# ---------------------------------------------------------------- one run


def clean_bookings(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bookings of one run, one row per patient and day, role no_show or valid."""
    return _drop_run_key(_run(spark, data_dir, as_of).bookings)


def clean_prescriptions(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Prescriptions of one run, one row per department, patient and issue day."""
    return _drop_run_key(_run(spark, data_dir, as_of).prescriptions)


def unit_compliance(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of closed prescription patient-days with a same-day valid booking, per unit."""
    return _drop_run_key(reports.unit_compliance(_run(spark, data_dir, as_of, **LEAN)))


def unit_compliance_normalized(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unit compliance with forgiving name keys, beside the exact-key compliant count."""
    exact = reports.unit_compliance(_run(spark, data_dir, as_of, **LEAN)).select(
        "as_of", "unit", F.col("compliant").alias("exact_compliant")
    )
    loose = reports.unit_compliance(_run(spark, data_dir, as_of, forgiving_keys=True, **LEAN))
    return loose.join(exact, ["as_of", "unit"], "left").select(
        "unit",
        "total",
        "compliant",
        "pct",
        F.coalesce(F.col("exact_compliant"), F.lit(0)).alias("exact_compliant"),
    )


def unit_compliance_by_cabinet_branch(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each unit's compliant patient-days by the branch whose cabinet held the booking."""
    return _drop_run_key(reports.unit_compliance_by_cabinet_branch(
        _run(spark, data_dir, as_of, booking_payload=("branch",), prescription_payload=())
    ))


def unbooked_prescriptions(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run-day prescriptions whose patient has no valid booking in the period."""
    return _drop_run_key(reports.unbooked_prescriptions(_run(spark, data_dir, as_of, **WITH_SNILS)))


def unmarked_attendance(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Past no-shows who received a prescription the same day."""
    return _drop_run_key(reports.unmarked_attendance(_run(spark, data_dir, as_of, **WITH_SLOT)))


def unmarked_attendance_by_cabinet(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unrecorded attendances counted per branch and cabinet."""
    return _drop_run_key(reports.unmarked_attendance_by_cabinet(_run(spark, data_dir, as_of, **WITH_SLOT)))


def division_dashboard(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compliance per dashboard division plus the organisation total."""
    return _drop_run_key(reports.division_dashboard(_run(spark, data_dir, as_of, **LEAN)))


def division_dashboard_display(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard in display order with the closing period row."""
    return _drop_run_key(reports.division_dashboard_display(_run(spark, data_dir, as_of, **LEAN)))


def rating_points(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rating points of each unit and division."""
    return _drop_run_key(reports.rating(_run(spark, data_dir, as_of, **LEAN)))


def rate_recovery_plan(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Extra compliant patient-days each unit needs to reach the next band."""
    return _drop_run_key(reports.rate_recovery_plan(_run(spark, data_dir, as_of, **LEAN)))


def noncompliant_prescriptions(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Closed patient-days without a same-day valid booking."""
    return _drop_run_key(reports.noncompliant_prescriptions(_run(spark, data_dir, as_of, **WITH_SNILS)))


def doctor_compliance(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compliance per prescribing doctor."""
    return _drop_run_key(reports.compliance_by(
        _run(spark, data_dir, as_of, booking_payload=(), prescription_payload=("doctor_name",)),
        ["doctor_name"],
    ))


def department_compliance(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compliance per manifest department."""
    return _drop_run_key(reports.compliance_by(_run(spark, data_dir, as_of, **LEAN), ["department"]))


def category_compliance(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compliance per benefit category code."""
    return _drop_run_key(reports.compliance_by(
        _run(spark, data_dir, as_of, booking_payload=(), prescription_payload=("category_code",)),
        ["category_code"],
    ))


def compliance_by_day(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compliance per unit and issue day."""
    return _drop_run_key(
        reports.compliance_by(_run(spark, data_dir, as_of, **LEAN), ["unit", "issue_date"])
    )


def planned_visits(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bookings on or after the run day still awaiting the visit."""
    return _drop_run_key(reports.planned_visits(_run(spark, data_dir, as_of, **WITH_SLOT)))


def cabinet_no_show_rates(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """No-show rate per cabinet over the closed days of the period."""
    return _drop_run_key(reports.cabinet_no_show_rates(
        _run(spark, data_dir, as_of, booking_payload=("cabinet",), prescription_payload=())
    ))


def hidden_attendance(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient-days where keep-first hid a later valid booking."""
    return _drop_run_key(reports.hidden_attendance(_run(spark, data_dir, as_of, **LEAN)))


def cross_department_patient_days(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient-days counted in more than one department."""
    return _drop_run_key(reports.cross_department_patient_days(_run(spark, data_dir, as_of, **LEAN)))


def unit_hierarchy(spark, data_dir) -> DataFrame:
    """The manifest flattened to a unit dimension with division."""
    return _unit_hierarchy(Feeds(spark, data_dir).unit_manifest)


# ---------------------------------------------------------------- history


def reporting_period(spark, data_dir) -> DataFrame:
    """The reporting period of every export run."""
    feeds = Feeds(spark, data_dir)
    return history.reporting_periods(feeds.bookings, feeds.prescriptions)


def compliance_backfill(spark, data_dir, output: str | None = None) -> DataFrame:
    """Unit compliance of every run, written partitioned by as_of and read back."""
    path = output or new_output(spark, "compliance_backfill")
    backfill = history.compliance_backfill(_history(spark, data_dir, **LEAN))
    # One file per run: the result is units x runs, so hashing it by run before
    # the partitioned write avoids a file per task and run.
    write_table(backfill.repartition("as_of"), path, ("as_of",))
    return read_table_as(spark, path, BACKFILL_DDL)


def division_dashboard_history(spark, data_dir) -> DataFrame:
    """The division dashboard of every export run."""
    return history.division_dashboard_history(_history(spark, data_dir, **LEAN))


def division_dashboard_display_history(spark, data_dir, output: str | None = None) -> DataFrame:
    """The displayed dashboard of every run, archived by run and read back."""
    path = output or new_output(spark, "dashboard_archive")
    shown = reports.division_dashboard_display(_history(spark, data_dir, **LEAN))
    write_table(shown.repartition("as_of"), path, ("as_of",))
    return read_table_as(spark, path, DISPLAY_DDL)


def shortfall_by_cause(spark, data_dir) -> DataFrame:
    """Non-compliant patient-days of every run, counted per unit and cause."""
    return history.shortfall_by_cause(_history(spark, data_dir, **LEAN))


def misspelt_patient_matches(spark, data_dir) -> DataFrame:
    """Unbooked prescriptions and same-day bookings whose names are one edit apart."""
    return history.misspelt_patient_matches(_history(spark, data_dir, **LEAN))


def monthly_rating_indicator(spark, data_dir) -> DataFrame:
    """Share of prescriptions issued through the cabinets per month, with rating points."""
    feeds = Feeds(spark, data_dir)
    return indicator.monthly_rating_indicator(
        feeds.bookings, feeds.prescriptions, feeds.cabinets, _unit_hierarchy(feeds.unit_manifest)
    )


def run_row_accounting(spark, data_dir, output: str | None = None) -> DataFrame:
    """Every exported row of each run by what became of it, stored beside the run's compliance.

    Writes ``unit_compliance`` and ``row_accounting`` under ``output``, both from the same
    grouped rows, and returns the second read back.
    """
    path = output or new_output(spark, "row_accounting")
    feeds = Feeds(spark, data_dir)
    units = _unit_hierarchy(feeds.unit_manifest)
    bookings = saved(accounting.booking_groups(feeds.bookings, feeds.cabinets), "booking-groups")
    issued = accounting.prescription_groups(feeds.prescriptions, units)
    flagged = saved(accounting.flag_groups(issued, bookings), "prescription-groups")
    rates = count_matches(accounting.closed_groups(flagged), ["as_of", "unit"])
    write_table(rates, f"{path}/unit_compliance")
    write_table(accounting.row_accounting(bookings, flagged), f"{path}/row_accounting")
    return read_table_as(spark, f"{path}/row_accounting", ACCOUNTING_DDL)


def rate_after_late_marks(spark, data_dir) -> DataFrame:
    """Unit compliance of every run with the visit marks known 0, 1, 7 and 28 days later."""
    feeds = Feeds(spark, data_dir)
    return late_marks.rate_after_late_marks(
        feeds.bookings, _history(spark, data_dir, **LEAN).prescriptions, feeds.cabinets
    )


def distinct_patients_rolling(spark, data_dir, table: str | None = None) -> DataFrame:
    """Estimated distinct patients of the four weeks up to each run, per unit, department and in all.

    Merges the prescriptions into the stored daily summaries, then answers from those alone.
    """
    feeds = Feeds(spark, data_dir)
    units = _unit_hierarchy(feeds.unit_manifest)
    table = table or new_output(spark, "patient_summaries")
    patient_summaries.merge_daily_summaries(feeds.prescriptions, units, table, uuid.uuid4().hex)
    runs = feeds.prescriptions.select("export_date").distinct()
    return patient_summaries.distinct_patients_rolling(patient_summaries.daily_summaries(spark, table), runs, units)


def unbooked_history(spark, data_dir) -> DataFrame:
    """The unbooked-prescription worklist of every export run."""
    return history.unbooked_history(_history(spark, data_dir, **WITH_SNILS))


def unit_compliance_wow(spark, data_dir) -> DataFrame:
    """Week-over-week unit rates of consecutive Monday runs."""
    return history.unit_compliance_wow(
        history.compliance_backfill(_history(spark, data_dir, **LEAN))
    )


def worklist_follow_up(spark, data_dir) -> DataFrame:
    """For each worklist row, the first later run that saw the patient booked."""
    rec = _history(spark, data_dir, **WITH_SNILS)
    return history.worklist_follow_up(history.unbooked_history(rec), rec)


def patients_repeatedly_unbooked(spark, data_dir) -> DataFrame:
    """Patients on unbooked worklists on three or more issue days."""
    return history.patients_repeatedly_unbooked(
        history.unbooked_history(_history(spark, data_dir, **WITH_SNILS))
    )


def unbooked_by_doctor(spark, data_dir) -> DataFrame:
    """Unbooked worklist rows per prescribing doctor over the history."""
    rec = _history(
        spark, data_dir, booking_payload=(), prescription_payload=("snils", "doctor_name")
    )
    return history.unbooked_by_doctor(history.unbooked_history(rec, with_doctor=True))


# ---------------------------------------------------------------- data quality


def validate_bookings(spark, data_dir, output: str | None = None) -> DataFrame:
    """Quarantine of booking rows the reports drop or misread, with the reason.

    Writes the quarantine table and returns it read back; ``quarantine_counts``
    reports the rows per reason.
    """
    path = output or new_output(spark, "quarantined_bookings")
    write_table(quality.validate_bookings(Feeds(spark, data_dir).bookings), path)
    return read_table_as(spark, path, QUARANTINE_DDL)


def validate_prescriptions(spark, data_dir, output: str | None = None) -> DataFrame:
    """Quarantine of prescription rows that cannot be matched or attributed."""
    feeds = Feeds(spark, data_dir)
    path = output or new_output(spark, "quarantined_prescriptions")
    rows = quality.validate_prescriptions(feeds.prescriptions, _unit_hierarchy(feeds.unit_manifest))
    write_table(rows, path)
    return read_table_as(spark, path, QUARANTINE_DDL)


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per reason of a quarantine table."""
    return quality.reason_counts(quarantine)


def duplicate_export_files(spark, data_dir) -> DataFrame:
    """Export files with sheet rows landed more than once."""
    feeds = Feeds(spark, data_dir)
    return quality.duplicate_export_files(feeds.bookings, feeds.prescriptions)


def export_coverage(spark, data_dir) -> DataFrame:
    """Files and rows per run for each in-scope cabinet and manifest unit."""
    feeds = Feeds(spark, data_dir)
    return quality.export_coverage(
        feeds.bookings, feeds.prescriptions, feeds.cabinets, _unit_hierarchy(feeds.unit_manifest)
    )


def namesake_conflicts(spark, data_dir) -> DataFrame:
    """Patient keys shared by different insurance numbers."""
    return quality.namesake_conflicts(Feeds(spark, data_dir).prescriptions)


def patient_name_variants(spark, data_dir) -> DataFrame:
    """Spellings of one patient name that exact matching keeps apart."""
    return quality.patient_name_variants(Feeds(spark, data_dir).prescriptions)


def late_prescription_lines(spark, data_dir) -> DataFrame:
    """Prescription lines first exported after their day left the window."""
    return quality.late_prescription_lines(Feeds(spark, data_dir).prescriptions)


def approx_distinct_patients_by_unit(spark, data_dir) -> DataFrame:
    """Estimated distinct patients per unit and week."""
    feeds = Feeds(spark, data_dir)
    return quality.approx_distinct_patients_by_unit(
        feeds.prescriptions, _unit_hierarchy(feeds.unit_manifest)
    )


def approx_entry_lag_quantiles(spark, data_dir) -> DataFrame:
    """Approximate median and 90th percentile of entry lag per unit."""
    feeds = Feeds(spark, data_dir)
    return quality.approx_entry_lag_quantiles(
        feeds.prescriptions, _unit_hierarchy(feeds.unit_manifest)
    )


def booking_status_upsert(spark, data_dir, as_of=None, table: str | None = None) -> DataFrame:
    """Merge the run ``as_of``, or all runs, into the stored booking table; return its current state.

    The table is a new one unless ``table`` names it.  Merging a run again changes nothing.
    """
    bookings = Feeds(spark, data_dir).bookings
    path = table or new_output(spark, "booking_table")
    if as_of is not None:
        bookings = bookings.filter(F.col("export_date") == as_date(as_of))
    booking_state.merge_bookings(bookings, path, uuid.uuid4().hex)
    return booking_state.stored_bookings(spark, path)


def booking_lead_time(spark, data_dir) -> DataFrame:
    """Days between creating a booking and the visit, per cabinet."""
    return booking_state.booking_lead_time(cells.booking_exports_with_creation(Feeds(spark, data_dir).export_cells))


def status_corrections(spark, data_dir) -> DataFrame:
    """Bookings whose visit mark changed between export runs."""
    return booking_state.status_corrections(Feeds(spark, data_dir).bookings)


def patient_identity_clusters(spark, data_dir) -> DataFrame:
    """Insurance numbers linked by shared names into connected clusters."""
    return identity.identity_clusters(Feeds(spark, data_dir).prescriptions)


def no_show_risk(spark, data_dir) -> DataFrame:
    """Predicted no-show probability of the bookings from March on."""
    return risk.no_show_risk(Feeds(spark, data_dir).bookings)


# ---------------------------------------------------------------- ingest


def ingest_booking_exports(spark, data_dir, output: str | None = None) -> DataFrame:
    """Booking rows cut from decoded export sheets, written as a landing table."""
    path = output or new_output(spark, "booking_exports")
    write_table(cells.booking_exports(Feeds(spark, data_dir).export_cells), path)
    return read_table_as(spark, path, BOOKING_EXPORT_DDL)


def ingest_prescription_exports(spark, data_dir, output: str | None = None) -> DataFrame:
    """Prescription rows of listed units cut from decoded sheets, landed by department."""
    feeds = Feeds(spark, data_dir)
    path = output or new_output(spark, "prescription_exports")
    rows = cells.prescription_exports(feeds.export_cells, _unit_hierarchy(feeds.unit_manifest))
    write_table(rows, path, ("department",))
    return read_table_as(spark, path, PRESCRIPTION_EXPORT_DDL)


def read_department_registers(spark, data_dir) -> DataFrame:
    """Unit, issue date, insurance number and patient of register workbooks."""
    return cells.register_rows(Feeds(spark, data_dir).export_cells)


def validate_export_layouts(spark, data_dir) -> DataFrame:
    """Layout, header check, data rows and width of every raw export sheet."""
    return cells.export_layout_checks(Feeds(spark, data_dir).export_cells)


# ---------------------------------------------------------------- register and workbooks


def _register(spark, data_dir, as_of) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return register.department_register(
        feeds.prescriptions, _unit_hierarchy(feeds.unit_manifest), as_of
    )


def write_department_register(
    spark, data_dir, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Store one run's prescription lines partitioned by department, replacing the last."""
    path = output or new_output(spark, "register")
    return register.store_register(spark, _register(spark, data_dir, as_of), path)


def column_widths(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Display width of every register column per department."""
    return register.register_column_widths(_register(spark, data_dir, as_of))


def render_report_workbooks(
    spark, data_dir, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Export the run's register as one workbook per department."""
    out_dir = output or new_output(spark, "register_workbooks")
    return register.render_register(_register(spark, data_dir, as_of), out_dir)


def read_workbooks(spark, folder: str) -> DataFrame:
    """Decode every workbook under ``folder`` into (source_file, row_no, cells)."""
    return workbooks.read_workbooks(spark, folder)


# ---------------------------------------------------------------- weekly run


def weekly_reconciliation_run(
    spark, data_dir, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Write and publish the run's four report workbooks; list what was published."""
    out_root = output or output_path(spark, "weekly")
    return weekly.run_weekly(spark, data_dir, as_of, out_root)


def reports_from_raw_exports(
    spark, exports: str, manifest: str, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """From a folder of export workbooks and a JSON manifest to the four report workbooks.

    Returns every sheet row of the published workbooks.
    """
    out_root = output or output_path(spark, "weekly_from_exports")
    weekly.publish_reports(spark, raw_exports.read_exports(spark, exports, manifest, as_of), as_of, out_root)
    return weekly.published_cells(spark, out_root, as_of)


def reconciliation_rerun_after_stop(
    spark, data_dir, as_of=DEFAULT_AS_OF, output: str | None = None
) -> DataFrame:
    """Restart a stopped weekly run: the same call, safe to repeat at any point.

    Every attempt writes to a folder of its own, and readers see it only once the
    run's pointer names it.  What a stopped attempt left is never published.
    """
    return weekly_reconciliation_run(spark, data_dir, as_of, output)
