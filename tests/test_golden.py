"""A small run worked out by hand: every report of the 2024-01-25 run.

The rows are made up for the test; each exercises one rule of the reports.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rxaudit.plans import reports
from rxaudit.plans.run import Reconciliation
from rxaudit.sources.tables import Frames

from tests.conftest import rows_of

AS_OF = dt.date(2024, 1, 25)
BOOKING_FILE = "appt/2024-01-25/4172-000.xlsx"
EXPORTED = dt.datetime(2024, 1, 25, 8, 0)

BOOKINGS = [
    (1, "Ф1", "1 Анин Ан Анович, x", "23.01.2024 09:00", "Явка"),
    (2, "Ф1", "1 Анин Ан Анович, x", "23.01.2024 08:00", "Неявка"),
    (3, "Ф1", "2 Бокин Бор Борович, x", "23.01.2024 09:00", "Запись отменена"),
    (4, "Ф1", "2 Бокин Бор Борович, x", "23.01.2024 10:00", "Явка"),
    (5, "Ф1", "3 Верин Вер Верович, x", "24.01.2024 00:00", "Неявка"),
    (6, "Ф1", "4 Горин Гор Горович, x", "25.01.2024 15:00", "Неявка"),
    (7, "Ф1", "5 Донин Дон Донович, x", "22.01.2024 09:00", None),
    (8, "ИТОГО", "5 Донин Дон Донович, x", "24.01.2024 09:00", "Явка"),
    (9, "Ф1", None, "23.01.2024 09:00", "Явка"),
    (10, "Ф1", "6 Ежов Еж", "23.01.2024 09:00", "Явка"),
]
PRESCRIPTIONS = [
    (1, "ОСП 1 А", "23.01.2024", "Анин Ан Анович"),
    (2, "ОСП 1 Б", "23.01.2024", "АНИН АН АНОВИЧ"),
    (3, "ОСП 12", "23.01.2024", "Анин Ан Анович"),
    (4, "ОСП 1 А", "23.01.2024", "Бокин Бор Борович"),
    (5, "ОСП 1 А", "24.01.2024", "Верин Вер Верович"),
    (6, "ЦАОП", "24.01.2024", "Верин Вер Верович"),
    (7, "ОСП 1 А", "25.01.2024", "Горин Гор Горович"),
    (8, "ОСП 1 А", "25.01.2024", "Анин Ан Анович"),
    (9, "ОСП 1 А", "25.01.2024", "Верин Вер Верович"),
    (10, "Филиал ОСП 3", "24.01.2024", "Донин Дон Донович"),
    (11, "ОСП 1 А", "23.01.2024", None),
]


@pytest.fixture(scope="module")
def rec(spark):
    bookings = spark.createDataFrame(
        [
            (BOOKING_FILE, r, AS_OF, EXPORTED, branch, "К1", raw, time, status)
            for r, branch, raw, time, status in BOOKINGS
        ],
        "source_file string, row_no long, export_date date, exported_at timestamp_ntz, "
        "branch string, cabinet string, patient_raw string, appointment_time string, status string",
    )
    prescriptions = spark.createDataFrame(
        [
            (f"rx/2024-01-25/{unit}-000.xlsx", r, AS_OF, EXPORTED, f"s{r}", day, "Врач В. В.",
             f"100-000-{r:03d} 00", name, "081", "адрес", "препарат", 1.0)
            for r, unit, day, name in PRESCRIPTIONS
        ],
        "source_file string, row_no long, export_date date, exported_at timestamp_ntz, "
        "serial_no string, issue_date string, doctor_name string, snils string, "
        "patient_name string, category_code string, address string, drug string, quantity double",
    )
    cabinets = spark.createDataFrame(
        [("4172", "К1", "Ф1", True), ("4312", "К2", "Ф1", False)],
        "cabinet_id string, cabinet string, branch string, in_scope boolean",
    )
    manifest = spark.createDataFrame(
        [
            (1, "Д1", [("ОСП 1 А",), ("ОСП 1 Б",)]),
            (2, "Д2", [("ОСП 12",), ("ЦАОП",), ("Филиал ОСП 3",)]),
            (3, "Д3", []),
        ],
        "department_pos int, department string, units array<struct<name: string>>",
    )
    return Reconciliation.build(spark, Frames(bookings, prescriptions, cabinets, manifest), AS_OF)


def test_unbooked_prescriptions(rec):
    got = rows_of(reports.unbooked_prescriptions(rec).drop("as_of", "snils"))
    assert got == [("Д1", "ОСП 1 А", AS_OF, "ВЕРИН ВЕР ВЕРОВИЧ")]


def test_unmarked_attendance_keeps_equal_rows(rec):
    got = rows_of(reports.unmarked_attendance(rec).drop("as_of"))
    row = ("Ф1", "К1", "ВЕРИН ВЕР ВЕРОВИЧ", "2024-01-24 вне расписания")
    assert got == [row, row]


def test_unit_compliance(rec):
    got = rows_of(reports.unit_compliance(rec).drop("as_of"))
    assert got == [
        ("ОСП 1 А", 3, 1, 33),
        ("ОСП 12", 1, 1, 100),
        ("Филиал ОСП 3", 1, 0, 0),
        ("ЦАОП", 1, 0, 0),
    ]


def test_division_dashboard(rec):
    got = rows_of(reports.division_dashboard(rec).drop("as_of"))
    assert got == [
        ("0", 1, 0, 0),
        ("TOTAL", 6, 2, 33),
        ("ОСП 1", 4, 2, 50),
        ("ЦАОП", 1, 0, 0),
    ]


def test_dashboard_display_order_and_period(rec):
    got = [tuple(r) for r in reports.division_dashboard_display(rec).orderBy("position").drop("as_of").collect()]
    assert got == [
        (1, "0", "0"),
        (2, "ОСП 1", "50"),
        (3, "ЦАОП", "0"),
        (4, "TOTAL", "33"),
        (5, "Период", "c 2024-01-22 по 2024-01-24"),
    ]


def test_planned_visit(rec):
    got = rows_of(reports.planned_visits(rec).select("patient_key", "booking_date"))
    assert got == [("ГОРИН ГОР ГОРОВИЧ", AS_OF)]


def test_hidden_attendance(rec):
    got = rows_of(reports.hidden_attendance(rec).drop("as_of"))
    assert got == [("БОКИН БОР БОРОВИЧ", dt.date(2024, 1, 23), "Запись отменена", "Явка")]


def test_cross_department_patient_day(rec):
    got = rows_of(reports.cross_department_patient_days(rec).drop("as_of"))
    assert got == [
        ("АНИН АН АНОВИЧ", dt.date(2024, 1, 23), 2, ["Д1", "Д2"]),
        ("ВЕРИН ВЕР ВЕРОВИЧ", dt.date(2024, 1, 24), 2, ["Д1", "Д2"]),
    ]


def test_empty_run_still_has_total(spark, rec):
    empty = Reconciliation(
        booking_rows=rec.booking_rows.limit(0),
        first_bookings=rec.first_bookings.limit(0),
        bookings=rec.bookings.limit(0),
        prescriptions=rec.prescriptions.limit(0),
        units=rec.units,
        runs=rec.runs,
    )
    got = rows_of(reports.division_dashboard(empty).drop("as_of"))
    assert got == [("TOTAL", 0, 0, None)]
