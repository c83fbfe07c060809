"""Cell-text dates and reporting periods as Column expressions.

Exports write dates as day-first text (``d.m.yyyy [H:MM[:SS]]``) or ISO text
(``yyyy-mm-dd [HH:MM:SS]``).  Both are rewritten into ISO order and cast with
``try_cast`` to ``timestamp_ntz``: no session time zone is involved (so a
daylight-saving gap cannot move a slot), and impossible dates become null
instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxaudit.config import OFF_SCHEDULE_LABEL

_TIME = r"(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
DAY_FIRST = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}" + _TIME + "$"
ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME + "$"


def parse_cell_timestamp(text: Column) -> Column:
    """Timestamp of a day-first or ISO cell; a bare date is midnight.

    Anything else, including impossible dates such as 31.02.2024, is null.
    """
    iso_order = F.regexp_replace(
        text, r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", "$3-$2-$1"
    )
    return (
        F.when(text.rlike(DAY_FIRST), iso_order.try_cast("timestamp_ntz"))
        .when(text.rlike(ISO), text.try_cast("timestamp_ntz"))
    )


def parse_cell_date(text: Column) -> Column:
    """Calendar day of a day-first or ISO cell, with or without a time."""
    return parse_cell_timestamp(text).cast("date")


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ISO text, or a Column as is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def period_start(as_of: Column) -> Column:
    """First day of the reporting period of a run dated ``as_of``.

    The Monday of the week holding the day before the run: on Mondays this is
    the previous Monday (the whole last week), otherwise this week's Monday.
    """
    return F.trunc(F.date_sub(as_of, 1), "week")


def in_period(day: Column, as_of: Column) -> Column:
    """``day`` lies in the run's reporting period, both ends included."""
    return day.between(period_start(as_of), as_of)


def closed_end(as_of: Column) -> Column:
    """Last day counted in the rate: the day before the run."""
    return F.date_sub(as_of, 1)


def week_start(day: Column) -> Column:
    """Monday of the week holding ``day``."""
    return F.trunc(day, "week")


def appointment_label(ts: Column, off_schedule: str = OFF_SCHEDULE_LABEL) -> Column:
    """Slot written ``yyyy-MM-dd HH:mm``; a midnight slot reads as off-schedule.

    Formatting works on the text form of the zone-less timestamp, so the
    session time zone never shifts it.  Seconds are ignored.
    """
    text = ts.cast("string")
    return F.when(
        F.substring(text, 12, 5) == "00:00",
        F.concat(F.substring(text, 1, 10), F.lit(" " + off_schedule)),
    ).otherwise(F.substring(text, 1, 16))
