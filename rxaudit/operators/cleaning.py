"""Cleaning of the two feeds: scope, filters, keys, dates and keep-first.

Every row carries ``as_of``, the date of the export run it came from.  A
single run is the same plan with ``export_date = as_of`` pushed into the scan;
a history backfill keeps every run and partitions all later steps by
``as_of``, so each run is computed from its own rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.config import STATUS_NO_SHOW, STATUS_PLANNED, SUMMARY_CAPTIONS, Presets
from rxaudit.functions import (
    as_date,
    booking_person_key,
    cabinet_id_of_file,
    in_period,
    is_summary_row,
    parse_cell_date,
    parse_cell_timestamp,
    prescription_person_key,
)
from rxaudit.sources.manifest import tag_units

KeyFn = Callable[[Column], Column]

# Columns a kept booking / prescription row can carry; reports ask for the
# ones they use, so the rest is pruned from the scan and the shuffle.
BOOKING_PAYLOAD = ("branch", "cabinet", "appointment_ts", "status")
PRESCRIPTION_PAYLOAD = ("unit", "snils", "doctor_name", "category_code")


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """The first row per key in ``order``, with its ``payload`` columns.

    Written as ``min(struct(order..., payload...))`` per key, an aggregate that
    Spark combines on the map side before the shuffle: a hot key (a placeholder
    patient holding a large share of all rows) reaches the reducer as one row
    per map task instead of all its rows.  The order columns must be non-null
    and identify a row, so exact copies of a row are interchangeable.
    """
    packed = F.struct(*[F.col(c) for c in list(order) + list(payload)])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(*keys, "_first.*")


def scope_runs(df: DataFrame, as_of=None) -> DataFrame:
    """Rows of one run (``export_date = as_of``), or of every run; adds ``as_of``."""
    if as_of is not None:
        df = df.filter(F.col("export_date") == as_date(as_of))
    return df.withColumn("as_of", F.col("export_date"))


def in_scope_cabinets(cabinets: DataFrame) -> DataFrame:
    """Ids of the cabinets the weekly run requests."""
    return cabinets.filter(F.col("in_scope")).select("cabinet_id")


def of_cabinets(bookings: DataFrame, cabinets: DataFrame | None) -> DataFrame:
    """Bookings of the offices in scope; all of them if no offices are given."""
    if cabinets is None:
        return bookings
    named = bookings.withColumn("cabinet_id", cabinet_id_of_file(F.col("source_file")))
    return named.join(in_scope_cabinets(cabinets), "cabinet_id", "left_semi")


def booking_rows(
    bookings: DataFrame,
    cabinets: DataFrame | None,
    as_of=None,
    key_fn: KeyFn = booking_person_key,
    captions: Sequence[str] = SUMMARY_CAPTIONS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Booking rows before keep-first: in-scope, caption-free, keyed, in period.

    Columns: as_of, patient_key, booking_date, branch, cabinet, appointment_ts,
    status, source_file, row_no, and the ``extra`` columns of the export.
    """
    rows = (
        of_cabinets(scope_runs(bookings, as_of), cabinets)
        .filter(~is_summary_row(F.col("branch"), captions))
        .withColumn("patient_key", key_fn(F.col("patient_raw")))
        .withColumn("appointment_ts", parse_cell_timestamp(F.col("appointment_time")))
        .withColumn("booking_date", F.col("appointment_ts").cast("date"))
    )
    return rows.filter(
        F.col("patient_key").isNotNull()
        & in_period(F.col("booking_date"), F.col("as_of"))
    ).select(
        "as_of",
        "patient_key",
        "booking_date",
        "branch",
        "cabinet",
        "appointment_ts",
        "status",
        "source_file",
        "row_no",
        *extra,
    )


def first_bookings(rows: DataFrame, payload: Sequence[str] = BOOKING_PAYLOAD) -> DataFrame:
    """The first booking row in file order per run, patient and day.

    Runs before any status filter, so a cancelled first row hides a later
    attended one on the same day, as the weekly report has always counted.
    ``status`` is always kept: the roles depend on it.
    """
    carried = [c for c in BOOKING_PAYLOAD if c in payload or c == "status"]
    return keep_first(
        rows,
        ["as_of", "patient_key", "booking_date"],
        ["source_file", "row_no"],
        carried,
    )


def booking_role(status: Column, presets: Presets = Presets()) -> Column:
    """``no_show``, ``valid`` or null (void) for the mark of a kept booking.

    Reads the columns ``booking_date`` and ``as_of``: only a day before the run can be
    a no-show.
    """
    no_show = (status == STATUS_NO_SHOW) & (F.col("booking_date") < F.col("as_of"))
    void = status.isNull() | status.isin(*presets.void_statuses)
    return F.when(no_show, F.lit("no_show")).when(~void, F.lit("valid"))


def assign_booking_roles(first: DataFrame, presets: Presets = Presets()) -> DataFrame:
    """Split kept bookings into past no-shows and valid bookings.

    ``no_show``: status exactly Неявка on a day before the run.  The rest loses
    null, cancelled and rescheduled statuses; a Неявка on the run day or later
    is a planned visit and is relabelled so.
    """
    status = F.col("status")
    columns = [
        c
        for c in (
            "as_of",
            "patient_key",
            "booking_date",
            "role",
            "branch",
            "cabinet",
            "appointment_ts",
            "status",
            "source_file",
            "row_no",
        )
        if c == "role" or c in first.columns
    ]
    return (
        first.withColumn("role", booking_role(status, presets))
        .filter(F.col("role").isNotNull())
        .withColumn(
            "status",
            F.when(
                (F.col("role") == "valid") & (status == STATUS_NO_SHOW), F.lit(STATUS_PLANNED)
            ).otherwise(status),
        )
        .select(*columns)
    )


def clean_bookings(
    bookings: DataFrame,
    cabinets: DataFrame,
    as_of=None,
    key_fn: KeyFn = booking_person_key,
    presets: Presets = Presets(),
    payload: Sequence[str] = BOOKING_PAYLOAD,
) -> DataFrame:
    """One row per run, patient and day, with role ``no_show`` or ``valid``."""
    rows = booking_rows(bookings, cabinets, as_of, key_fn, presets.captions)
    return assign_booking_roles(first_bookings(rows, payload), presets)


def prescription_rows(
    prescriptions: DataFrame,
    units: DataFrame,
    as_of=None,
    key_fn: KeyFn = prescription_person_key,
) -> DataFrame:
    """Prescription lines of listed units, keyed and within the period."""
    rows = (
        tag_units(scope_runs(prescriptions, as_of), units)
        .withColumn("patient_key", key_fn(F.col("patient_name")))
        .withColumn("issue_date", parse_cell_date(F.col("issue_date")))
    )
    return rows.filter(
        F.col("patient_key").isNotNull()
        & in_period(F.col("issue_date"), F.col("as_of"))
    )


def first_prescriptions(
    rows: DataFrame, payload: Sequence[str] = PRESCRIPTION_PAYLOAD
) -> DataFrame:
    """One row per run, department, patient and issue day.

    Several drugs of one visit count once; the unit listed first in the
    manifest gets the row.  The same patient-day in two departments stays twice.
    ``unit`` is always kept.
    """
    carried = [c for c in PRESCRIPTION_PAYLOAD if c in payload or c == "unit"]
    kept = keep_first(
        rows,
        ["as_of", "department", "patient_key", "issue_date"],
        ["unit_pos", "source_file", "row_no"],
        carried,
    )
    order = (
        "as_of",
        "department",
        "patient_key",
        "issue_date",
        "unit",
        "unit_pos",
        "snils",
        "doctor_name",
        "category_code",
        "source_file",
        "row_no",
    )
    return kept.select(*[c for c in order if c in kept.columns])


def clean_prescriptions(
    prescriptions: DataFrame,
    units: DataFrame,
    as_of=None,
    key_fn: KeyFn = prescription_person_key,
    payload: Sequence[str] = PRESCRIPTION_PAYLOAD,
) -> DataFrame:
    """Prescription patient-days per run and department, attributed to a unit."""
    return first_prescriptions(prescription_rows(prescriptions, units, as_of, key_fn), payload)
