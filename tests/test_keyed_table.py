"""Stored tables merged batch by batch, with repeats and stops in between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rxaudit import jobs
from rxaudit.plans import booking_state
from rxaudit.sources import keyed_table
from rxaudit.sources.tables import read_table
from tests.conftest import rows_of

DDL = "k string, n long"


def totals(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def files(path: str) -> dict[str, set[str]]:
    return {part: set(os.listdir(f"{path}/{part}")) for part in os.listdir(path) if part.startswith("part=")}


def test_a_merge_rewrites_only_touched_parts(spark, scratch):
    path = f"{scratch}/table"
    keys = [f"k{i}" for i in range(200)]
    keyed_table.merge_into(spark.createDataFrame([(k, 1) for k in keys], DDL), path, ["k"], totals, 0)
    before = files(path)
    keyed_table.merge_into(spark.createDataFrame([("k7", 5), ("new", 1), ("new", 1)], DDL), path, ["k"], totals, 1)
    after = files(path)
    assert 1 <= sum(before.get(part) != names for part, names in after.items()) <= 2
    want = {**dict.fromkeys(keys, 1), "k7": 6, "new": 2}
    assert rows_of(keyed_table.read_keyed(spark, path, DDL)) == sorted(want.items())


def test_a_stopped_merge_is_finished_once(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    first, second = (spark.createDataFrame([("a", n), ("b", n)], DDL) for n in (1, 10))
    keyed_table.merge_into(first, path, ["k"], totals, "m1")
    # Stopped before anything was complete, then after the new parts were put in place.
    broken = lambda rows: totals(rows).withColumn("n", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        keyed_table.merge_into(second, path, ["k"], broken, "m2")
    assert rows_of(keyed_table.read_keyed(spark, path, DDL)) == [("a", 1), ("b", 1)]
    for _ in range(2):
        keyed_table.merge_into(second, path, ["k"], totals, "m2")
        assert rows_of(keyed_table.read_keyed(spark, path, DDL)) == [("a", 11), ("b", 11)]


def test_runs_merged_in_any_order_and_twice_give_the_current_bookings(spark, sf0001, scratch):
    table = f"{scratch}/bookings"
    for as_of in ("2024-03-05", "2024-03-04", "2024-03-06", "2024-03-04"):
        got = jobs.booking_status_upsert(spark, sf0001, as_of, table)
    rows = read_table(spark, sf0001, "bookings").filter("export_date between '2024-03-04' and '2024-03-06'")
    assert rows_of(got) == rows_of(booking_state.current_bookings(rows)) != []
