"""Names one edit apart, against a brute-force pairing."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from rxaudit import jobs
from rxaudit.operators.similar_names import close_names


def edits(a: str, b: str) -> int | None:
    """0 or 1 edits from one name to the other, else None."""
    if a == b:
        return 0
    letters = set(b)
    for i in range(len(a) + 1):
        head, tail = a[:i], a[i:]
        near = {head + tail[1:], head + tail[1:2] + tail[:1] + tail[2:]}
        near |= {head + c + rest for c in letters for rest in (tail, tail[1:])}
        if b in near:
            return 1
    return None


def test_pairs_match_brute_force(spark):
    names = ["".join(p) for n in range(5) for p in itertools.product("абё", repeat=n)]
    rng = random.Random(3)
    left = [(rng.randrange(2), n) for n in names] + [(None, "а"), (1, None)]
    right = [(rng.randrange(2), n) for n in names for _ in range(2)] + [(None, "а"), (1, None)]
    got = close_names(
        spark.createDataFrame(left, "day int, a_name string"), spark.createDataFrame(right, "day int, b_name string"),
        ["day"], "a_name", "b_name",
    ).collect()
    known = lambda rows: {r for r in rows if None not in r}
    want = {(d, a, b, edits(a, b)) for d, a in known(left) for e, b in known(right) if d == e and edits(a, b) is not None}
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_spellings_travel_as_numbers(spark):
    left, right = (spark.createDataFrame([(1, "анна")], f"day int, {side}_name string") for side in "ab")
    pairs = close_names(left, right, ["day"], "a_name", "b_name")
    plan = pairs._jdf.queryExecution().analyzed()
    exploded = [line for line in plan.toString().splitlines() if "Generate" in line]
    # A long column ends in L; a text column would carry every name once per letter.
    assert len(exploded) == 2 and all(re.search(r"spelling#\d+L\b", line) for line in exploded)


def test_misspelt_matches_of_all_runs(spark, sf001):
    normal = lambda key: " ".join(key.upper().replace("Ё", "Е").split())
    want = {}
    for as_of in ("2024-02-12", "2024-03-04", "2024-03-05"):
        lost = jobs.noncompliant_prescriptions(spark, sf001, as_of).collect()
        booked = jobs.clean_bookings(spark, sf001, as_of).filter("role = 'valid'").collect()
        for rx in lost:
            for b in booked:
                n = edits(normal(rx.patient_key), normal(b.patient_key)) if rx.issue_date == b.booking_date else None
                if n is not None:
                    want.setdefault((rx.issue_date, rx.patient_key, b.patient_key, n), set()).add(as_of)
    found = jobs.misspelt_patient_matches(spark, sf001)
    got = {tuple(r)[:4]: r.n_runs for r in found.collect()}
    assert all(edits(normal(a), normal(b)) == n for _, a, b, n in got)
    assert want and all(got[pair] >= len(seen) for pair, seen in want.items())
    assert "Cartesian" not in found._jdf.queryExecution().toString() and "NestedLoop" not in found._jdf.queryExecution().toString()
    assert found.groupBy("issue_date", "prescription_key", "booking_key").count().filter(F.col("count") > 1).isEmpty()
