"""Scalar expressions: name keys, dates, rates, divisions and rating points."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rxaudit.functions import (
    appointment_label,
    booking_person_key,
    division_of,
    forgiving_name,
    is_summary_row,
    least_count_for_percent,
    parse_cell_date,
    parse_cell_timestamp,
    period_start,
    rating_points,
    whole_percent,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()[0]


@pytest.mark.parametrize(
    "raw, key",
    [
        ("7 Ёлкин Пётр Ильич, 1950", "ЁЛКИН ПЁТР ИЛЬИЧ"),
        ("7 Ёлкин Пётр, 1950", "ЁЛКИН ПЁТР, 1950"),
        ("7  Ёлкин Пётр Ильич", " ЁЛКИН ПЁТР"),
        ("№5 Анин Ан", None),
        (None, None),
    ],
)
def test_booking_person_key(spark, raw, key):
    assert one(spark, booking_person_key, raw) == key


def test_booking_key_keeps_comma_removal_to_fourth_token(spark):
    # Commas are removed from the fourth token only.
    assert one(spark, booking_person_key, "1 А,б В Г, x") == "А,Б В Г"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03.02.2024", dt.datetime(2024, 2, 3)),
        ("3.2.2024 9:05", dt.datetime(2024, 2, 3, 9, 5)),
        ("2024-01-16 17:30:00", dt.datetime(2024, 1, 16, 17, 30)),
        ("31.02.2024", None),
        ("00.00.0000", None),
        ("", None),
        ("не указано", None),
        ("--:--", None),
        (None, None),
    ],
)
def test_parse_cell_timestamp(spark, text, expected):
    assert one(spark, parse_cell_timestamp, text) == expected


def test_parse_ignores_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York; a zone-less parse keeps it.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = one(spark, parse_cell_timestamp, "10.3.2024 2:30")
        label = one(spark, lambda c: appointment_label(parse_cell_timestamp(c)), "10.3.2024 2:30")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert ts == dt.datetime(2024, 3, 10, 2, 30)
    assert label == "2024-03-10 02:30"


def test_parse_cell_date(spark):
    assert one(spark, parse_cell_date, "03.02.2024") == dt.date(2024, 2, 3)
    assert one(spark, parse_cell_date, "12.03.2024 10:15") == dt.date(2024, 3, 12)


@pytest.mark.parametrize(
    "day, start",
    [
        (dt.date(2024, 1, 28), dt.date(2024, 1, 22)),
        (dt.date(2024, 1, 29), dt.date(2024, 1, 22)),
        (dt.date(2024, 1, 30), dt.date(2024, 1, 29)),
    ],
)
def test_period_start(spark, day, start):
    assert one(spark, period_start, day, "v date") == start


@pytest.mark.parametrize(
    "text, label",
    [
        ("2024-02-27 00:00:30", "2024-02-27 вне расписания"),
        ("2024-02-27 10:00:00", "2024-02-27 10:00"),
    ],
)
def test_appointment_label(spark, text, label):
    assert one(spark, lambda c: appointment_label(c.cast("timestamp_ntz")), text) == label


def test_whole_percent_rounding(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (0, 0)], "p long, t long")
    got = df.select(
        whole_percent(F.col("p"), F.col("t")).alias("m"),
        whole_percent(F.col("p"), F.col("t"), multiply_first=False).alias("d"),
    ).collect()
    assert [tuple(r) for r in got] == [(12, 12), (58, 57), (None, None)]


def test_rating_points(spark):
    df = spark.createDataFrame([(p,) for p in (39, 40, 59, 60, 70, 71, None)], "v long")
    got = [r[0] for r in df.select(rating_points(F.col("v"))).collect()]
    assert got == [0, 1, 1, 3, 3, 5, None]


def test_least_count_matches_brute_force(spark):
    cases = [(e, t) for e in (40, 60, 71) for t in range(1, 120)]
    df = spark.createDataFrame(cases, "e long, t long")
    got = {
        (r.e, r.t): r.c
        for r in df.select("e", "t", least_count_for_percent(F.col("e"), F.col("t")).alias("c")).collect()
    }

    def bround(x):
        # Python's round() rounds half to even, as the reports do.
        return round(x)

    for e, t in cases:
        brute = next((c for c in range(0, t + 2) if bround(100 * c / t) >= e), None)
        assert got[(e, t)] == brute, (e, t)


@pytest.mark.parametrize(
    "unit, division",
    [
        ("ОСП 12 Амбулатория", "ОСП 1"),
        ("ОСП 3 Заречная", "ОСП 3"),
        ("Филиал ОСП 3", "0"),
        ("осп 9 Дубравная ночная", "0"),
        ("ЦАОП Ясеневка", "ЦАОП"),
        ("Ленинградская терапия", "Ленинградская 9"),
        ("Амбулатория Берёзовка", "0"),
    ],
)
def test_division_of(spark, unit, division):
    assert one(spark, division_of, unit) == division


@pytest.mark.parametrize(
    "branch, caption",
    [("ИТОГО", True), ("итого за день", True), ("Среднее время", True), (None, False), ("ОСП 1", False)],
)
def test_summary_captions(spark, branch, caption):
    assert one(spark, is_summary_row, branch) is caption


def test_forgiving_name(spark):
    assert one(spark, forgiving_name, "  Ёлкин   пётр  ") == "ЕЛКИН ПЕТР"
    assert one(spark, forgiving_name, "   ") is None


def test_iso_dates_need_two_digits(spark):
    cells = spark.createDataFrame([("2024-1-5",), ("2024-01-05",), ("5.1.2024",)], "cell string")
    days = [r[0] for r in cells.select(parse_cell_date(cells["cell"])).collect()]
    assert days[0] is None and days[1] == days[2] is not None
