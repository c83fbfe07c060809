"""Physical plans: no Python evaluation in the report plans, no pair products,
filters and column pruning reach the Parquet scan, keep-first combines map-side."""

from __future__ import annotations

import datetime as dt

import pytest

from rxaudit import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORT_JOBS = [
    jobs.unit_compliance,
    jobs.unbooked_prescriptions,
    jobs.unmarked_attendance,
    jobs.division_dashboard_display,
    jobs.rating_points,
    jobs.hidden_attendance,
]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda j: j.__name__)
def test_report_plans_stay_in_the_jvm(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_run_filter_and_pruning_reach_the_scan(spark, sf001):
    df = jobs.unit_compliance(spark, sf001, dt.date(2024, 3, 4))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(export_date), EqualTo(export_date,2024-03-04)]" in plan
    assert "EqualTo(in_scope,true)" in plan
    # Columns no report step uses are never read.
    for unused in (
        "address", "drug", "quantity", "exported_at", "serial_no",
        "snils", "doctor_name", "category_code", "cabinet",
    ):
        assert f"{unused}#" not in plan and f"{unused}:" not in plan


def test_keep_first_aggregates_before_the_shuffle(spark, sf001):
    df = jobs.clean_bookings(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate (map side) precedes the exchange on the keep-first key.
    assert "partial_min" in plan
