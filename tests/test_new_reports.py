"""Branch split, causes of the shortfall, dashboard archive and lead times."""

from __future__ import annotations

from pyspark.sql import functions as F

from rxaudit import jobs
from rxaudit.plans.booking_state import booking_lead_time
from tests.conftest import rows_of


def test_branches_add_up_to_unit_compliance(spark, sf001):
    split = jobs.unit_compliance_by_cabinet_branch(spark, sf001)
    got = split.groupBy("unit", "total").agg(F.sum("compliant").alias("compliant"))
    units = jobs.unit_compliance(spark, sf001).filter("compliant > 0").select("unit", "total", "compliant")
    assert rows_of(got) == rows_of(units) != []


def test_causes_add_up_to_the_shortfall(spark, sf001):
    causes = jobs.shortfall_by_cause(spark, sf001)
    assert {r.cause for r in causes.select("cause").distinct().collect()} == {"unmarked", "void", "other_day", "no_booking"}
    got = causes.groupBy("as_of", "unit").agg(F.sum("n_rows").alias("n"))
    lost = jobs.compliance_backfill(spark, sf001).select("as_of", "unit", (F.col("total") - F.col("compliant")).alias("n"))
    assert rows_of(got) == rows_of(lost.filter("n > 0"))


def test_archive_holds_what_each_run_showed(spark, sf0001):
    archive = jobs.division_dashboard_display_history(spark, sf0001)
    for day in ("2024-03-04", "2024-02-14"):
        shown = jobs.division_dashboard_display(spark, sf0001, as_of=day)
        assert rows_of(archive.filter(F.col("as_of") == day).drop("as_of")) == rows_of(shown) != []


def test_lead_time_counts_each_booking_once(spark):
    rows = [
        ("raw/appt/d1/7-000.xlsx", "Ф1", "p1", "05.01.2024 09:00", "01.01.2024 10:00"),
        ("raw/appt/d2/7-000.xlsx", "Ф1", "p1", "05.01.2024 09:00", "01.01.2024"),
        ("raw/appt/d2/7-000.xlsx", None, "p2", "05.01.2024 09:00", "06.01.2024"),
        ("raw/appt/d2/7-000.xlsx", "ИТОГО", "p3", "05.01.2024 09:00", "01.01.2024"),
        ("raw/appt/d2/7-000.xlsx", "Ф1", "", "05.01.2024 09:00", "01.01.2024"),
        ("raw/appt/d2/7-000.xlsx", "Ф1", "p4", "--:--", "01.01.2024"),
        ("raw/appt/d2/8-000.xlsx", "Ф1", None, "05.01.2024 09:00", "01.01.2024"),
    ]
    exports = spark.createDataFrame(
        rows, "source_file string, branch string, patient_raw string, appointment_time string, created string"
    )
    assert [tuple(r) for r in booking_lead_time(exports).collect()] == [("7", 2, 1.5, 1.5, 4)]
