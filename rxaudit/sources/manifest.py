"""The unit manifest: departments and their units, flattened to a dimension.

The manifest is a fixed configuration document (tens of units), not a fact
table, so the one ordering window below runs over a bounded number of rows.
Joins against it are left to Spark's size-checked broadcast
(``spark.sql.autoBroadcastJoinThreshold``), which falls back to a shuffle join
if a manifest ever outgrows the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.functions import division_of, file_stem


def unit_hierarchy(manifest: DataFrame) -> DataFrame:
    """One row per unit entry: department, 1-based manifest position, division.

    ``unit_pos`` numbers the entries of all departments read in
    ``department_pos`` order, then list order.  Departments without units give
    no row.
    """
    before = Window.orderBy("department_pos").rowsBetween(Window.unboundedPreceding, -1)
    offsets = manifest.select(
        "department_pos",
        "department",
        "units",
        F.coalesce(F.sum(F.size("units")).over(before), F.lit(0)).alias("offset"),
    )
    return offsets.select(
        "department_pos",
        "department",
        "offset",
        F.posexplode("units").alias("pos", "entry"),
    ).select(
        "department_pos",
        "department",
        F.col("entry.name").alias("unit"),
        (F.col("offset") + F.col("pos") + 1).cast("int").alias("unit_pos"),
        division_of(F.col("entry.name")).alias("division"),
    )


def tag_units(rows: DataFrame, units: DataFrame, all_counters: bool = False) -> DataFrame:
    """Attach unit, department and unit_pos from the file name of each row.

    Rows whose file names no manifest unit (exact text match) are dropped:
    only listed units are read.
    """
    dim = units.select("unit", "department", "unit_pos")
    return rows.withColumn("unit", file_stem(F.col("source_file"), all_counters)).join(
        dim, "unit", "inner"
    )
