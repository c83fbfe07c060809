"""Data-quality checks over the landing tables: quarantines, repeats, coverage.

Each check is a small number of aggregations that Spark combines map-side;
none brings rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.config import Presets
from rxaudit.functions import (
    booking_person_key,
    cabinet_id_of_file,
    file_stem,
    forgiving_name,
    is_summary_row,
    is_valid_snils,
    normalized_snils,
    parse_cell_date,
    parse_cell_timestamp,
    period_start,
    prescription_person_key,
    week_start,
)


def _first_failing(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check that fails, or null."""
    expr = None
    for reason, failed in checks:
        expr = (F.when if expr is None else expr.when)(failed, F.lit(reason))
    return expr


def _quarantined(rows: DataFrame, reason: Column) -> DataFrame:
    """Failing rows with their reason, once per (source_file, row_no).

    Copies of a row fail alike, so passing rows leave before anything is shuffled.
    """
    return (
        rows.select("source_file", "row_no", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["source_file", "row_no"])
    )


def validate_bookings(bookings: DataFrame, presets: Presets = Presets()) -> DataFrame:
    """Booking rows the reports drop or misread, with the first failing reason."""
    status = F.col("status")
    reason = _first_failing(
        [
            ("caption", is_summary_row(F.col("branch"), presets.captions)),
            ("no_key", booking_person_key(F.col("patient_raw")).isNull()),
            ("bad_time", parse_cell_timestamp(F.col("appointment_time")).isNull()),
            ("bad_status", status.isNotNull() & ~status.isin(*presets.known_statuses)),
        ]
    )
    return _quarantined(bookings, reason)


def validate_prescriptions(prescriptions: DataFrame, units: DataFrame) -> DataFrame:
    """Prescription rows that cannot be matched or attributed, with the reason."""
    known = units.select("unit", F.lit(True).alias("listed"))
    rows = prescriptions.withColumn("unit", file_stem(F.col("source_file"))).join(
        known, "unit", "left"
    )
    reason = _first_failing(
        [
            ("unknown_unit", F.col("listed").isNull()),
            ("no_key", F.col("patient_name").isNull()),
            ("bad_date", parse_cell_date(F.col("issue_date")).isNull()),
            ("bad_snils", ~is_valid_snils(F.col("snils"))),
        ]
    )
    return _quarantined(rows, reason)


def reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def _repeated_rows(df: DataFrame, table: str) -> DataFrame:
    per_row = df.groupBy("source_file", "row_no").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("source_file")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.max("n").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(F.lit(table).alias("table"), "source_file", "n_rows", "n_distinct", "copies")
    )


def duplicate_export_files(bookings: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Export files in which some sheet row was landed more than once."""
    return _repeated_rows(bookings, "bookings").unionByName(
        _repeated_rows(prescriptions, "prescriptions")
    )


def export_coverage(
    bookings: DataFrame, prescriptions: DataFrame, cabinets: DataFrame, units: DataFrame
) -> DataFrame:
    """Files and rows per run for every in-scope cabinet and manifest unit.

    Observed (run, source, name) counts are spread into one column per expected
    export with ``pivot`` over the fixed cabinet and unit lists, which fills
    missing exports with nulls, and then unpivoted back to rows with zeros.
    The pivot values are the configured dimension (a few dozen names), known
    before the data is read.
    """
    observed = (
        bookings.select(
            "export_date",
            F.lit("bookings").alias("source"),
            cabinet_id_of_file(F.col("source_file")).alias("name"),
            "source_file",
        )
        .unionByName(
            prescriptions.select(
                "export_date",
                F.lit("prescriptions").alias("source"),
                file_stem(F.col("source_file")).alias("name"),
                "source_file",
            )
        )
        .withColumn("entity", F.concat_ws("\u0001", "source", "name"))
    )
    expected = (
        cabinets.filter(F.col("in_scope"))
        .select(F.lit("bookings").alias("source"), F.col("cabinet_id").alias("name"))
        .unionByName(units.select(F.lit("prescriptions").alias("source"), F.col("unit").alias("name")))
        .select(F.concat_ws("\u0001", "source", "name").alias("entity"))
    )
    entities = sorted(r.entity for r in expected.distinct().collect())
    per_file = observed.groupBy("export_date", "entity", "source_file").agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = (
        per_file.groupBy("export_date")
        .pivot("entity", entities)
        .agg(F.struct(F.count(F.lit(1)).alias("f"), F.sum("n").alias("r")))
    )
    cells = grid.select(
        "export_date",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(e).alias("entity"),
                        F.col(f"`{e}`.f").alias("f"),
                        F.col(f"`{e}`.r").alias("r"),
                    )
                    for e in entities
                ]
            )
        ).alias("c"),
    )
    parts = F.split(F.col("c.entity"), "\u0001")
    return cells.select(
        "export_date",
        F.get(parts, 0).alias("source"),
        F.get(parts, 1).alias("name"),
        F.coalesce(F.col("c.f"), F.lit(0)).cast("long").alias("n_files"),
        F.coalesce(F.col("c.r"), F.lit(0)).cast("long").alias("n_rows"),
    )


def namesake_conflicts(prescriptions: DataFrame) -> DataFrame:
    """Patient keys shared by two or more distinct insurance numbers."""
    pairs = prescriptions.select(
        prescription_person_key(F.col("patient_name")).alias("patient_key"),
        normalized_snils(F.col("snils")).alias("snils"),
    ).filter(F.col("patient_key").isNotNull() & F.col("snils").isNotNull())
    return (
        pairs.distinct()
        .groupBy("patient_key")
        .agg(F.count(F.lit(1)).alias("n_snils"))
        .filter(F.col("n_snils") >= 2)
    )


def patient_name_variants(prescriptions: DataFrame) -> DataFrame:
    """Spellings of one name differing only by case, Ё/Е or spacing."""
    rows = prescriptions.filter(F.col("patient_name").isNotNull()).select(
        F.coalesce(forgiving_name(F.col("patient_name")), F.lit("")).alias("norm"),
        "patient_name",
    )
    per_spelling = rows.groupBy("norm", "patient_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("norm")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_rows"))
        .filter(F.col("n_variants") >= 2)
    )


def late_prescription_lines(prescriptions: DataFrame) -> DataFrame:
    """Lines whose first export came after their issue day left every window."""
    lines = (
        prescriptions.withColumn("day", parse_cell_date(F.col("issue_date")))
        .filter(F.col("day").isNotNull())
        .groupBy("serial_no")
        .agg(F.min("day").alias("issue_date"), F.min("export_date").alias("first_export_date"))
    )
    return lines.filter(
        F.col("issue_date") < period_start(F.col("first_export_date"))
    ).select(
        "serial_no",
        "issue_date",
        "first_export_date",
        F.datediff("first_export_date", "issue_date").alias("lag_days"),
    )


def listed_prescriptions(prescriptions: DataFrame, units: DataFrame) -> DataFrame:
    """Prescription rows of manifest units, tagged with the unit."""
    return prescriptions.withColumn("unit", file_stem(F.col("source_file"))).join(
        units.select("unit"), "unit", "left_semi"
    )


def approx_distinct_patients_by_unit(
    prescriptions: DataFrame, units: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per unit and week.

    ``rsd`` 0.01 keeps 95 % of estimates within 2 % of the exact count, with
    fixed-size sketches that merge map-side, so no distinct set is shuffled.
    """
    rows = (
        listed_prescriptions(prescriptions, units)
        .withColumn("day", parse_cell_date(F.col("issue_date")))
        .filter(F.col("day").isNotNull() & F.col("patient_name").isNotNull())
    )
    return rows.groupBy("unit", week_start(F.col("day")).alias("week_start")).agg(
        F.approx_count_distinct(prescription_person_key(F.col("patient_name")), rsd)
        .cast("double")
        .alias("n_patients")
    )


def approx_entry_lag_quantiles(
    prescriptions: DataFrame, units: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile of days from issue to first export, per unit.

    ``percentile_approx`` with ``accuracy`` 10 000 keeps the rank error within
    0.01 % of the number of lags, from mergeable sketches.
    """
    rows = (
        listed_prescriptions(prescriptions, units)
        .withColumn("day", parse_cell_date(F.col("issue_date")))
        .filter(F.col("day").isNotNull())
    )
    lines = rows.groupBy("serial_no").agg(
        F.min(F.struct("export_date", "source_file", "row_no", "unit")).alias("first"),
        F.min("day").alias("issue_day"),
    )
    lags = lines.select(
        F.col("first.unit").alias("unit"),
        F.datediff("first.export_date", "issue_day").alias("lag"),
    )
    return lags.groupBy("unit").agg(
        F.percentile_approx("lag", 0.5, accuracy).cast("double").alias("p50_lag"),
        F.percentile_approx("lag", 0.9, accuracy).cast("double").alias("p90_lag"),
        F.count(F.lit(1)).alias("n_lines"),
    )
