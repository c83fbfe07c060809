"""Aggregations and report shaping: counts, rates, roll-ups and ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.config import PERIOD_LABEL, TOTAL_LABEL
from rxaudit.functions import closed_end, division_of, period_start, whole_percent


def count_matches(flagged: DataFrame, by: Sequence[str], flag: str = "compliant") -> DataFrame:
    """Rows and flagged rows per group, with the whole percent (multiply first)."""
    return (
        flagged.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(flag)).alias("compliant"))
        .withColumn("pct", whole_percent(F.col("compliant"), F.col("total")))
    )


def regroup_by_division(
    unit_counts: DataFrame,
    runs: DataFrame,
    total_label: str = TOTAL_LABEL,
    rules=None,
) -> DataFrame:
    """Division rows per run plus an organisation total that is always present.

    ``runs`` lists the ``as_of`` values that must get a total row even without
    any unit row (then 0 of 0 with a null rate).  Rates are recomputed from the
    summed counts, dividing first.
    """
    division = division_of(F.col("unit")) if rules is None else division_of(F.col("unit"), rules)
    by_division = (
        unit_counts.withColumn("division", division)
        .groupBy("as_of", "division")
        .agg(F.sum("total").alias("total"), F.sum("compliant").alias("compliant"))
    )
    # Each run contributes a zero row, so its total exists even without units.
    zeros = runs.select(
        "as_of", F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("compliant")
    )
    totals = (
        by_division.select("as_of", "total", "compliant")
        .unionByName(zeros)
        .groupBy("as_of")
        .agg(
            F.sum("total").cast("long").alias("total"),
            F.sum("compliant").cast("long").alias("compliant"),
        )
        .select("as_of", F.lit(total_label).alias("division"), "total", "compliant")
    )
    return (
        by_division.select(
            "as_of",
            "division",
            F.col("total").cast("long").alias("total"),
            F.col("compliant").cast("long").alias("compliant"),
        )
        .unionByName(totals)
        .withColumn(
            "pct", whole_percent(F.col("compliant"), F.col("total"), multiply_first=False)
        )
    )


def period_text(as_of: Column) -> Column:
    """``c <start> по <closed_end>`` with a Latin ``c`` and ISO dates."""
    return F.concat(
        F.lit("c "),
        period_start(as_of).cast("string"),
        F.lit(" по "),
        closed_end(as_of).cast("string"),
    )


def dashboard_display(
    dashboard: DataFrame,
    runs: DataFrame,
    total_label: str = TOTAL_LABEL,
    period_label: str = PERIOD_LABEL,
) -> DataFrame:
    """Dashboard as shown: divisions by code point, the total, the period row.

    ``position`` is numbered within each run.  The dashboard holds one row per
    division of a fixed manifest, so the ordering window is small per run.
    The period rows come from ``runs``, not from the dashboard, so the
    dashboard is computed once.
    """
    kind = F.when(F.col("division") == total_label, 1).otherwise(0)
    rows = dashboard.select(
        "as_of",
        kind.alias("kind"),
        "division",
        F.col("pct").cast("string").alias("value"),
    )
    periods = (
        runs.select("as_of")
        .distinct()
        .select(
            "as_of",
            F.lit(2).alias("kind"),
            F.lit(period_label).alias("division"),
            period_text(F.col("as_of")).alias("value"),
        )
    )
    order = Window.partitionBy("as_of").orderBy("kind", "division")
    return (
        rows.unionByName(periods)
        .withColumn("position", F.row_number().over(order).cast("int"))
        .select("as_of", "position", "division", "value")
    )


def _width_maxima(df: DataFrame, by: Sequence[str], columns, pad: int) -> DataFrame:
    """Per group: ``pad`` + longer of header and longest value, one column each.

    Values are measured as text (a double as Spark writes it, e.g. ``1.0``),
    nulls as 0, in Unicode characters.  One aggregate, combined map-side.
    """
    return df.groupBy(*by).agg(
        *[
            (
                F.greatest(
                    F.coalesce(
                        F.max(F.length(F.coalesce(F.col(c).cast("string"), F.lit("")))),
                        F.lit(0),
                    ),
                    F.lit(len(header)),
                )
                + pad
            )
            .cast("int")
            .alias(f"w{i}")
            for i, (c, header) in enumerate(columns)
        ]
    )


def column_widths(
    df: DataFrame, by: Sequence[str], columns: Sequence[tuple[str, str]], pad: int = 5
) -> DataFrame:
    """Display width of each column per group, one row per (group, column)."""
    maxima = _width_maxima(df, by, columns, pad)
    stacked = maxima.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(header).alias("column"), F.col(f"w{i}").alias("width"))
                    for i, (_, header) in enumerate(columns)
                ]
            )
        ).alias("cw"),
    )
    return stacked.select(*by, "cw.column", "cw.width")


def width_arrays(
    df: DataFrame, by: Sequence[str], columns: Sequence[tuple[str, str]], pad: int = 5
) -> DataFrame:
    """The same widths as one int array per group, in column order."""
    maxima = _width_maxima(df, by, columns, pad)
    return maxima.select(
        *by, F.array(*[F.col(f"w{i}") for i in range(len(columns))]).alias("widths")
    )
