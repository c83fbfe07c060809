"""Cleaned bookings kept current by a stream, against the batch job over the same rows."""

from __future__ import annotations

import datetime as dt

from rxaudit.operators.cleaning import clean_bookings
from rxaudit.streaming.files import BOOKINGS_DDL
from rxaudit.streaming.jobs import cleaned_bookings, merge_cleaned_bookings
from tests.conftest import rows_of

TUESDAY, WEDNESDAY, THURSDAY = (dt.date(2024, 3, d) for d in (5, 6, 7))


# Patients and marks are made up for the test.
def export(spark, run, file, *rows):
    at = dt.datetime.combine(run, dt.time(8))
    return spark.createDataFrame(
        [(f"appt/{run}/7-{file}.xlsx", n, run, at, "Ф", "К", patient, slot, status) for n, (patient, slot, status) in enumerate(rows)],
        BOOKINGS_DDL,
    )


def test_follows_files_in_any_order_and_forgets_finished_runs(spark, scratch):
    one, two, three = "№1 Ан Бо Ви, 1990", "№2 Га До Ек, 1991", "№3 Жу За Ив, 1992"
    cabinets = spark.createDataFrame([("7", True)], "cabinet_id string, in_scope boolean")
    early = export(spark, TUESDAY, 1, (one, "04.03.2024 09:00", "Запись отменена"), (two, "04.03.2024 09:00", "Неявка"))
    late = export(spark, TUESDAY, 2, (one, "04.03.2024 10:00", "Пришел"), (two, "04.03.2024 10:00", "Пришел"),
                  (three, "05.03.2024 10:00", "Неявка"))
    next_run = export(spark, WEDNESDAY, 1, (one, "04.03.2024 10:00", "Пришел"), (None, None, None))
    last_run = export(spark, THURSDAY, 1, (two, "06.03.2024 10:00", "Пришел"))
    arrived, state = None, []
    # The later file comes first; the earlier one then removes one row and replaces another.
    for files in ([late], [early], [early, next_run], [last_run], [late]):
        for rows in files:
            rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            arrived = rows if arrived is None else arrived.union(rows)
        # Each call is a restart from the checkpoint.
        query = merge_cleaned_bookings(spark, f"{scratch}/in", cabinets, f"{scratch}/table", f"{scratch}/progress")
        state.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        want = clean_bookings(arrived, cabinets)
        got = cleaned_bookings(spark, f"{scratch}/table")
        assert rows_of(got.select(want.columns)) == rows_of(want) != []
    assert state[:2] == [3, 3] and state[-1] == 1
