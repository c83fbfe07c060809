"""Distinct patients of any period, from small daily summaries kept as a table.

A summary is a HyperLogLog sketch of the patients whom one unit prescribed to on one day.
Its size is bounded however many patients it covers, and merging a patient in twice changes
nothing.  So exports that overlap, or are merged again, leave the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.functions import parse_cell_date, prescription_person_key
from rxaudit.plans.quality import listed_prescriptions
from rxaudit.sources.keyed_table import merge_into, read_keyed

# 2^14 registers: a standard error of 0.8 %, in at most 16 KB a summary.
SKETCH_BITS = 14
SUMMARY_DDL = "unit string, day date, patients binary"


def merge_daily_summaries(prescriptions: DataFrame, units: DataFrame, table: str, merge_id: object) -> None:
    """Condense prescription rows by unit and issue day, and merge them into the stored table."""
    daily = (
        listed_prescriptions(prescriptions, units)
        .select("unit", parse_cell_date(F.col("issue_date")).alias("day"),
                prescription_person_key(F.col("patient_name")).alias("patient"))
        .dropna()
        .groupBy("unit", "day")
        # Hashed first, because sketches leave out empty text.
        .agg(F.hll_sketch_agg(F.xxhash64("patient"), SKETCH_BITS).alias("patients"))
    )
    merge_into(daily, table, ["unit", "day"], lambda rows: _merged(rows, "unit", "day"), merge_id)


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(F.hll_union_agg("patients").alias("patients"))


def daily_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The stored summaries: unit, day, patients (a sketch)."""
    return read_keyed(spark, table, SUMMARY_DDL)


def distinct_patients_rolling(
    summaries: DataFrame, period_ends: DataFrame, units: DataFrame, days: int = 28, total_label: str = "TOTAL"
) -> DataFrame:
    """Estimated distinct patients per unit, department and of all units, for each period.

    ``period_ends`` has one column of dates, each the last of a period of ``days`` days.
    Summaries are merged per level and day first, so each is repeated for the periods that
    hold it only once it stands for a whole level.
    """
    level = lambda name, value: F.struct(F.lit(name).alias("level"), value.alias("name"))
    levels = F.array(
        level("unit", F.col("unit")), level("department", F.col("department")), level("all", F.lit(total_label))
    )
    by_day = _merged(
        summaries.join(units.select("unit", "department"), "unit").select("day", "patients", F.inline(levels)),
        "level", "name", "day",
    )
    ends = period_ends.toDF("period_end").distinct()
    return (
        by_day.withColumn("period_end", F.explode(F.sequence("day", F.date_add("day", days - 1))))
        .join(ends, "period_end", "left_semi")
        .groupBy("period_end", "level", "name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("n_patients"))
    )
