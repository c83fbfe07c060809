"""Laws of the operators: keep-first, joins, roll-ups and history backfills."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from rxaudit import jobs
from rxaudit.operators.cleaning import keep_first
from rxaudit.plans import history, reports
from rxaudit.plans.run import Reconciliation
from rxaudit.sources.tables import Feeds
from tests.conftest import rows_of

ROWS = st.lists(
    st.tuples(st.sampled_from("abc"), st.integers(0, 3), st.integers(0, 50), st.text("xyz", max_size=2)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_keep_first_is_first_in_order_and_partitioning_free(spark, rows):
    # Made-up rows: (file, row, payload); duplicates of (file, row) share payloads.
    first_payload = {}
    for f, _, r, p in rows:
        first_payload.setdefault((f, r), p)
    data = [(k, f, r, first_payload[(f, r)]) for f, k, r, _ in rows]
    df = spark.createDataFrame(data, "k long, f string, r long, p string")
    expected = {}
    for k, f, r, p in sorted(data, key=lambda t: (t[1], t[2])):
        expected.setdefault(k, (f, r, p))
    for frame in (df, df.repartition(3), df.repartition(1, "r")):
        got = {row.k: (row.f, row.r, row.p) for row in keep_first(frame, ["k"], ["f", "r"], ["p"]).collect()}
        assert got == expected
    once = keep_first(df, ["k"], ["f", "r"], ["p"])
    assert rows_of(keep_first(once, ["k"], ["f", "r"], ["p"])) == rows_of(once)


def test_compliance_laws(spark, sf001):
    rec = Reconciliation.build(spark, Feeds(spark, sf001), dt.date(2024, 3, 4))
    units = reports.unit_compliance(rec)
    assert units.filter((F.col("compliant") < 0) | (F.col("compliant") > F.col("total"))).count() == 0
    closed = rec.prescriptions.filter(F.col("issue_date") < F.col("as_of")).count()
    assert units.agg(F.sum("total")).first()[0] == closed
    dash = {r.division: (r.total, r.compliant) for r in reports.division_dashboard(rec).collect()}
    total = dash.pop("TOTAL")
    assert total == tuple(map(sum, zip(*dash.values())))
    nonc = reports.noncompliant_prescriptions(rec).groupBy("unit").count()
    gaps = {r.unit: r.total - r.compliant for r in units.collect()}
    assert {r.unit: r["count"] for r in nonc.collect()} == {u: g for u, g in gaps.items() if g}
    by_day = reports.compliance_by(rec, ["unit", "issue_date"]).groupBy("unit").agg(
        F.sum("total").alias("t"), F.sum("compliant").alias("c")
    )
    assert {r.unit: (r.t, r.c) for r in by_day.collect()} == {
        r.unit: (r.total, r.compliant) for r in units.collect()
    }


def test_backfill_equals_single_runs(spark, sf001):
    backfill = history.compliance_backfill(Reconciliation.build(spark, Feeds(spark, sf001), None))
    for day in (dt.date(2024, 1, 8), dt.date(2024, 2, 14), dt.date(2024, 3, 4)):
        single = jobs.unit_compliance(spark, sf001, day)
        assert rows_of(backfill.filter(F.col("as_of") == day).drop("as_of")) == rows_of(single)


def test_unbooked_history_equals_single_runs(spark, sf001):
    hist = jobs.unbooked_history(spark, sf001)
    for day in (dt.date(2024, 1, 10), dt.date(2024, 3, 4)):
        single = jobs.unbooked_prescriptions(spark, sf001, day)
        assert rows_of(hist.filter(F.col("as_of") == day).drop("as_of")) == rows_of(single)


def test_worklist_follow_up_against_brute_force(spark, sf001):
    rec = Reconciliation.build(spark, Feeds(spark, sf001), None)
    unbooked = history.unbooked_history(rec)
    got = {
        (r.as_of, r.department, r.patient_key, r.issue_date): r.cleared_on
        for r in history.worklist_follow_up(unbooked, rec).collect()
    }
    valid = [
        (r.as_of, r.patient_key, r.booking_date)
        for r in rec.bookings.filter(F.col("role") == "valid").collect()
    ]
    for r in unbooked.collect():
        later = [a for a, k, d in valid if k == r.patient_key and a > r.as_of and d >= r.issue_date]
        assert got[(r.as_of, r.department, r.patient_key, r.issue_date)] == (min(later) if later else None)


def test_identity_clusters_against_brute_force(spark, sf0001):
    clusters = {r.snils: (r.cluster, r.cluster_size) for r in jobs.patient_identity_clusters(spark, sf0001).collect()}
    edges = [
        (r.s, r.n)
        for r in Feeds(spark, sf0001)
        .prescriptions.filter(F.col("snils").isNotNull() & F.col("patient_name").isNotNull())
        .select(
            F.regexp_replace("snils", "[- ]", "").alias("s"),
            F.trim(F.regexp_replace(F.replace(F.upper("patient_name"), F.lit("Ё"), F.lit("Е")), r"\s+", " ")).alias("n"),
        )
        .collect()
    ]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, n in edges:
        parent[find(("s", s))] = find(("n", n))
    groups = {}
    for s, _ in edges:
        groups.setdefault(find(("s", s)), set()).add(s)
    for members in groups.values():
        for s in members:
            assert clusters[s] == (min(members), len(members))
    assert len(clusters) == len({s for s, _ in edges})


def test_connected_snils_settles_a_long_chain(spark):
    from rxaudit.plans.identity import connected_snils

    # Made-up graph: one chain of 40 numbers linked through 39 names, built so
    # the least number sits at the far end, plus a lone number and a repeated edge.
    chain = [f"{100 - i:03d}" for i in range(40)]
    edges = [(chain[i], f"n{i}") for i in range(39)] + [(chain[i + 1], f"n{i}") for i in range(39)]
    edges += [("999", "alone"), ("999", "alone")]
    labels = {
        r.snils: r.label
        for r in connected_snils(spark.createDataFrame(edges, "snils string, name string")).collect()
    }
    assert labels == {**{s: min(chain) for s in chain}, "999": "999"}


def test_approximate_distinct_within_bounds(spark, sf001):
    from rxaudit.plans.quality import listed_prescriptions
    from rxaudit.sources.manifest import unit_hierarchy
    from rxaudit.functions import parse_cell_date, week_start

    feeds = Feeds(spark, sf001)
    approx = jobs.approx_distinct_patients_by_unit(spark, sf001)
    exact = (
        listed_prescriptions(feeds.prescriptions, unit_hierarchy(feeds.unit_manifest))
        .withColumn("day", parse_cell_date(F.col("issue_date")))
        .filter(F.col("day").isNotNull() & F.col("patient_name").isNotNull())
        .groupBy("unit", week_start(F.col("day")).alias("week_start"))
        .agg(F.count_distinct(F.upper("patient_name")).alias("exact"))
    )
    joined = exact.join(approx, ["unit", "week_start"], "full").collect()
    assert all(r.exact is not None and r.n_patients is not None for r in joined)
    errors = [abs(r.n_patients - r.exact) / r.exact for r in joined]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_no_show_model_quality(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from rxaudit.plans import risk

    bookings = Feeds(spark, sf001).bookings
    scored = risk.no_show_risk(bookings).join(risk.labels_of_scored(bookings), risk.BOOKING_ID)
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_no_show", labelCol="label").evaluate(scored)
    mean_p, share = scored.agg(F.avg("p_no_show"), F.avg("label")).first()
    assert auc >= 0.60
    assert abs(mean_p - share) <= 0.03


def test_weighted_no_show_model_equals_the_model_of_all_rows(spark):
    from rxaudit.plans import risk

    # Made-up bookings: three cabinets, of which the last sees most no-shows.
    rows = [(str(i % 3), "b", str(i % 5), str(9 + i % 2), "false", float(i * i % 7 < i % 3 * 2)) for i in range(300)]
    train = spark.createDataFrame(rows, [*risk.CATEGORICAL, "label"])
    by_row = risk.no_show_model().fit(train.withColumn("n", F.lit(1.0)))
    weighted = risk.fit_no_show_model(train)
    scores = lambda model: [r.probability[1] for r in model.transform(train.withColumn("n", F.lit(1.0))).collect()]
    assert scores(weighted) == pytest.approx(scores(by_row), abs=1e-4)


def test_merging_batches_gives_the_state_of_all_rows(spark, sf0001):
    from rxaudit.plans.booking_state import current_bookings, merge_states

    rows = Feeds(spark, sf0001).bookings
    cut = rows.agg(F.percentile_approx("exported_at", 0.5)).first()[0]
    early, late = rows.filter(F.col("exported_at") <= cut), rows.filter(F.col("exported_at") > cut)
    empty = spark.createDataFrame(
        [],
        "cabinet_id string, patient_raw string, appointment_time string, status string, "
        "source_file string, row_no long, exported_at timestamp_ntz, source_files array<string>",
    )
    once = merge_states(merge_states(empty, early), late)
    # Merging the later batch again, or the batches in the other order, changes nothing.
    again = merge_states(once, late)
    swapped = merge_states(merge_states(empty, late), early)
    columns = [c for c in once.columns if c != "source_files"]
    want = rows_of(current_bookings(rows).select(*columns))
    for merged in (once, again, swapped):
        assert rows_of(merged.select(*columns)) == want
