"""Row accounting, rates after late marks and stored patient summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rxaudit import jobs
from rxaudit.plans.accounting import booking_groups, row_accounting, prescription_groups, flag_groups
from rxaudit.plans.late_marks import rate_after_late_marks
from rxaudit.plans.patient_summaries import daily_summaries, distinct_patients_rolling, merge_daily_summaries
from rxaudit.sources.storage import new_output
from tests.conftest import rows_of

MONDAY, TUESDAY, WEDNESDAY = dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 6)
BOOKING_DDL = (
    "source_file string, row_no long, export_date date, exported_at timestamp_ntz, branch string, "
    "patient_raw string, appointment_time string, status string, cabinet string"
)
PRESCRIPTION_DDL = "source_file string, row_no long, export_date date, patient_name string, issue_date string"


# People and marks below are made up for the tests.
def _bookings(spark, rows):
    at = lambda day: dt.datetime.combine(day, dt.time(8))
    full = [(f"raw/{day}/{file}-000.xlsx", n, day, at(day), branch, patient, slot, status, "К1")
            for n, (file, day, branch, patient, slot, status) in enumerate(rows)]
    return spark.createDataFrame(full, BOOKING_DDL)


def _cabinets(spark):
    return spark.createDataFrame([("7", True), ("8", False)], "cabinet_id string, in_scope boolean")


def _units(spark):
    return spark.createDataFrame([("Д1", "Ю1", 1), ("Д1", "Ю2", 2)], "department string, unit string, unit_pos int")


def test_every_row_has_one_outcome(spark):
    one, two = "№1 Ан Бо Ви, 1990", "№2 Га До Ек, 1991"
    bookings = _bookings(spark, [
        ("8", WEDNESDAY, "Ф", one, "05.03.2024 09:00", "Пришел"),
        ("7", WEDNESDAY, "ИТОГО", None, None, None),
        ("7", WEDNESDAY, None, "Ан", "05.03.2024 09:00", "Пришел"),
        ("7", WEDNESDAY, "Ф", one, "31.02.2024 09:00", "Пришел"),
        ("7", WEDNESDAY, "Ф", one, "03.03.2024 09:00", "Пришел"),
        ("7", WEDNESDAY, "Ф", one, "05.03.2024 09:00", "Пришел"),
        ("7", WEDNESDAY, "Ф", one, "05.03.2024 10:00", "Неявка"),
        ("7", WEDNESDAY, "Ф", one, "04.03.2024 10:00", "Неявка"),
        ("7", WEDNESDAY, "Ф", two, "04.03.2024 10:00", None),
    ])
    bookings = bookings.union(bookings.filter("row_no = 5"))
    issued = spark.createDataFrame([
        ("x/Ю9-1.xlsx", 0, WEDNESDAY, "Ан Бо Ви", "05.03.2024"),
        ("x/Ю1-1.xlsx", 1, WEDNESDAY, None, "05.03.2024"),
        ("x/Ю1-1.xlsx", 2, WEDNESDAY, "Ан Бо Ви", ""),
        ("x/Ю1-1.xlsx", 3, WEDNESDAY, "Ан Бо Ви", "01.03.2024"),
        ("x/Ю1-1.xlsx", 4, WEDNESDAY, "Ан Бо Ви", "05.03.2024"),
        ("x/Ю2-1.xlsx", 5, WEDNESDAY, "ан бо ви", "05.03.2024"),
        ("x/Ю2-1.xlsx", 6, WEDNESDAY, "Ан Бо Ви", "04.03.2024"),
        ("x/Ю2-1.xlsx", 7, WEDNESDAY, "Ан Бо Ви", "06.03.2024"),
    ], PRESCRIPTION_DDL)
    groups = booking_groups(bookings, _cabinets(spark))
    flagged = flag_groups(prescription_groups(issued, _units(spark)), groups)
    got = {(r.feed, r.outcome): r.n_rows for r in row_accounting(groups, flagged).collect()}
    assert got == {
        **{("bookings", o): 1 for o in ("out_of_scope", "caption", "no_key", "bad_time", "out_of_period", "void", "no_show", "valid")},
        ("bookings", "not_first"): 2,
        **{("prescriptions", o): 1 for o in (
            "unknown_unit", "no_key", "bad_date", "out_of_period", "not_first", "open", "compliant", "noncompliant")},
    }


def test_accounting_is_stored_with_the_rates_of_the_same_rows(spark, sf0001):
    path = new_output(spark, "accounting-test")
    counts = jobs.run_row_accounting(spark, sf0001, path)
    rates = spark.read.parquet(f"{path}/unit_compliance")
    want = jobs.compliance_backfill(spark, sf0001)
    assert rows_of(rates.select(want.columns)) == rows_of(want) != []
    exported = spark.read.parquet(f"{sf0001}/bookings.parquet").count()
    assert counts.filter("feed = 'bookings'").agg(F.sum("n_rows")).first()[0] == exported


def test_late_mark_raises_the_rate_from_its_day_on(spark):
    one, two = "№1 Ан Бо Ви, 1990", "№2 Га До Ек, 1991"
    slot = "04.03.2024 09:00"
    bookings = _bookings(spark, [
        ("7", TUESDAY, "Ф", one, slot, "Неявка"),
        ("7", TUESDAY, "Ф", two, slot, "Пришел"),
        ("7", WEDNESDAY, "Ф", one, slot, "Пришел"),
        ("7", dt.date(2024, 3, 9), "Ф", two, slot, None),
        ("7", dt.date(2024, 3, 12), "Ф", one, "12.03.2024 09:00", None),
    ])
    issued = spark.createDataFrame(
        [(TUESDAY, "Ю1", "АН БО ВИ", MONDAY), (TUESDAY, "Ю1", "ГА ДО ЕК", MONDAY)],
        "as_of date, unit string, patient_key string, issue_date date",
    )
    got = rate_after_late_marks(bookings, issued, _cabinets(spark))
    # 28 days later is after the last export.
    assert rows_of(got) == [(TUESDAY, 0, "Ю1", 2, 1, 50), (TUESDAY, 1, "Ю1", 2, 2, 100), (TUESDAY, 7, "Ю1", 2, 1, 50)]


def test_no_delay_gives_the_rates_as_reported(spark, sf001):
    got = jobs.rate_after_late_marks(spark, sf001).filter("days_later = 0").drop("days_later")
    assert rows_of(got) == rows_of(jobs.compliance_backfill(spark, sf001)) != []


def test_rolling_patients_close_to_exact_and_steady_when_merged_again(spark, sf001):
    feeds = jobs.Feeds(spark, sf001)
    units = jobs.unit_hierarchy(spark, sf001)
    table = new_output(spark, "summaries-test")
    ends = feeds.prescriptions.select("export_date").distinct()
    merge_daily_summaries(feeds.prescriptions, units, table, "first")
    once = rows_of(distinct_patients_rolling(daily_summaries(spark, table), ends, units))
    merge_daily_summaries(feeds.prescriptions.filter("export_date > '2024-02-01'"), units, table, "again")
    assert rows_of(distinct_patients_rolling(daily_summaries(spark, table), ends, units)) == once

    rows = jobs.quality.listed_prescriptions(feeds.prescriptions, units).select(
        "unit", F.upper("patient_name").alias("patient"), jobs.quality.parse_cell_date(F.col("issue_date")).alias("day")
    ).dropna().distinct().join(units.select("unit", "department"), "unit").collect()
    exact = {}
    for end in [r[0] for r in ends.collect()]:
        for r in rows:
            if end - dt.timedelta(27) <= r.day <= end:
                for name in (("unit", r.unit), ("department", r.department), ("all", "TOTAL")):
                    exact.setdefault((end, *name), set()).add(r.patient)
    assert {r[:3] for r in once} == set(exact)
    errors = [abs(n / len(exact[end, level, name]) - 1) for end, level, name, n in once]
    assert max(errors) <= 0.05 and sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)
