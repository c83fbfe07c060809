"""Presets: the statuses, captions, layouts and labels the feeds use.

Every value here is an argument of the functions that use it; the presets
hold the values of the hospital exports the package was built for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The run the reports describe when no date is given.
DEFAULT_AS_OF = dt.date(2024, 3, 4)

# Booking statuses as the appointment system writes them.
STATUS_ATTENDED = "Явка"
STATUS_NO_SHOW = "Неявка"
STATUS_CANCELLED = "Запись отменена"
STATUS_RESCHEDULED = "Запись перенесена"
STATUS_PLANNED = "Запланирован"

# Words that mark subtotal/summary rows in the branch column of a booking export.
SUMMARY_CAPTIONS = ("Максимум", "Итог", "Среднее", "Количество")

# Label of the organisation-wide row of the dashboard.
TOTAL_LABEL = "TOTAL"
# Label of the closing row that names the reporting period.
PERIOD_LABEL = "Период"
# Replaces a midnight slot time in attendance lists ("outside the schedule").
OFF_SCHEDULE_LABEL = "вне расписания"

# Excel's row limit minus the header row: data rows per workbook.
MAX_SHEET_DATA_ROWS = 1_048_575


@dataclass(frozen=True)
class SheetLayout:
    """Where data sits in one kind of exported sheet."""

    first_data_row: int
    footer_rows: int
    columns: dict  # output name -> sheet column letter
    headers: dict  # sheet column letter -> expected row-1 header text


# Booking export: header in row 1, banner rows 2-3, four footer rows.
BOOKING_LAYOUT = SheetLayout(
    first_data_row=4,
    footer_rows=4,
    columns={
        "branch": "A",
        "cabinet": "C",
        "patient_raw": "H",
        "appointment_time": "K",
        "status": "O",
    },
    headers={
        "A": "Подразделение",
        "C": "Кабинет",
        "H": "ФИО пациента",
        "K": "Время приема по записи",
        "O": "Отметка о приеме",
    },
)

# Prescription export of one unit: header in row 1, banner rows 2-12, 18 footer rows.
PRESCRIPTION_LAYOUT = SheetLayout(
    first_data_row=13,
    footer_rows=18,
    columns={
        "serial_no": "C",
        "issue_date": "D",
        "doctor_name": "E",
        "snils": "I",
        "patient_name": "L",
        "category_code": "N",
        "address": "P",
        "drug": "S",
        "quantity": "X",
    },
    headers={
        "C": "Серия и номер",
        "D": "Дата выписки",
        "E": "ФИО врача",
        "I": "СНИЛС",
        "L": "ФИО пациента",
    },
)

# Department register: header in row 1, data from row 2, no footer.
REGISTER_LAYOUT = SheetLayout(
    first_data_row=2,
    footer_rows=0,
    columns={
        "unit": "A",
        "issue_date": "C",
        "snils": "E",
        "patient_name": "F",
    },
    headers={
        "A": "Отделение",
        "C": "Дата выписки",
        "E": "СНИЛС",
        "F": "ФИО пациента",
    },
)

# Register columns in file order with their display headers.
REGISTER_HEADERS = (
    ("unit", "Отделение"),
    ("serial_no", "Серия и номер"),
    ("issue_date", "Дата выписки"),
    ("doctor_name", "ФИО врача"),
    ("snils", "СНИЛС"),
    ("patient_name", "ФИО пациента"),
    ("category_code", "Код категории"),
    ("address", "Адрес"),
    ("drug", "Препарат"),
    ("quantity", "Количество"),
)

# Dashboard division rules, first match wins; anything else is division "0".
#   ("regex", pattern)     -> the matched prefix is the division
#   ("prefix", text, name) -> units starting with text belong to name
DIVISION_RULES = (
    ("regex", "^ОСП [0-9]"),
    ("prefix", "ЦАОП", "ЦАОП"),
    ("prefix", "Ленинградская", "Ленинградская 9"),
)
DIVISION_FALLBACK = "0"

# Rating scale: (lower edge of the rounded percent, points), ascending.
RATING_BANDS = ((0, 0), (40, 1), (60, 3), (71, 5))


@dataclass(frozen=True)
class Presets:
    """Arguments of the reports, bundled; the defaults are the hospital's."""

    void_statuses: tuple = (STATUS_CANCELLED, STATUS_RESCHEDULED)
    known_statuses: tuple = (
        STATUS_ATTENDED,
        STATUS_NO_SHOW,
        STATUS_CANCELLED,
        STATUS_RESCHEDULED,
    )
    captions: tuple = SUMMARY_CAPTIONS
    total_label: str = TOTAL_LABEL
    division_rules: tuple = field(default=DIVISION_RULES)
