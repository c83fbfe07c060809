"""The cleaned inputs shared by every report of one run or of the whole history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.config import Presets
from rxaudit.functions import (
    as_date,
    booking_person_key,
    forgiving_name,
    prescription_person_key,
)
from rxaudit.operators.cleaning import (
    BOOKING_PAYLOAD,
    PRESCRIPTION_PAYLOAD,
    assign_booking_roles,
    booking_rows,
    clean_prescriptions,
    first_bookings,
)
from rxaudit.sources.manifest import unit_hierarchy
from rxaudit.sources.tables import Feeds


def _forgiving_booking_key(raw):
    return forgiving_name(booking_person_key(raw))


def _forgiving_prescription_key(name):
    return forgiving_name(prescription_person_key(name))


@dataclass(frozen=True)
class Reconciliation:
    """Cleaned feeds of one run (``as_of`` given) or of every run (``as_of=None``).

    Every frame carries ``as_of``; the reports group and join on it, so the
    same plan serves a weekly run and a backfill of the whole history.
    """

    booking_rows: DataFrame  # in scope, keyed, in period, before keep-first
    first_bookings: DataFrame  # first row per run, patient and day
    bookings: DataFrame  # first rows with role no_show / valid
    prescriptions: DataFrame  # one row per run, department, patient and day
    units: DataFrame  # the unit dimension
    runs: DataFrame  # the as_of values the result must cover

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        feeds: Feeds,
        as_of=None,
        forgiving_keys: bool = False,
        presets: Presets = Presets(),
        booking_payload=BOOKING_PAYLOAD,
        prescription_payload=PRESCRIPTION_PAYLOAD,
    ) -> "Reconciliation":
        """Clean both feeds; the payloads name the columns the reports will use."""
        booking_key = _forgiving_booking_key if forgiving_keys else booking_person_key
        rx_key = _forgiving_prescription_key if forgiving_keys else prescription_person_key
        units = unit_hierarchy(feeds.unit_manifest)
        rows = booking_rows(feeds.bookings, feeds.cabinets, as_of, booking_key, presets.captions)
        first = first_bookings(rows, booking_payload)
        if as_of is None:
            runs = feeds.prescriptions.select(F.col("export_date").alias("as_of")).distinct()
        else:
            runs = spark.range(1).select(as_date(as_of).alias("as_of"))
        return cls(
            booking_rows=rows,
            first_bookings=first,
            bookings=assign_booking_roles(first, presets),
            prescriptions=clean_prescriptions(
                feeds.prescriptions, units, as_of, rx_key, prescription_payload
            ),
            units=units,
            runs=runs,
        )
