"""The feeds of one run, read from the workbooks and the manifest as they were downloaded.

Booking exports lie under ``appt/`` and prescription exports under ``rx/`` of one folder.
The folder holds what one run requested, so every office in it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.config import BOOKING_LAYOUT, PRESCRIPTION_LAYOUT, SheetLayout
from rxaudit.functions import as_date
from rxaudit.sources.cells import framed_rows, pick_columns
from rxaudit.sources.storage import saved
from rxaudit.sources.tables import Frames
from rxaudit.sources.workbooks import read_workbooks

BOOKING_FOLDER = "appt/"
PRESCRIPTION_FOLDER = "rx/"
# Only what the reports need: the units' logins in the document are never read.
MANIFEST_DDL = "departments array<struct<department: string, units: array<struct<name: string>>>>"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Departments and their units, in document order, from a JSON manifest.

    Columns: department_pos, department, units.  A department without units stays.
    """
    document = spark.read.schema(MANIFEST_DDL).option("multiLine", "true").json(path)
    entries = document.select(F.posexplode("departments").alias("pos", "entry"))
    no_units = F.array().cast("array<struct<name:string>>")
    return entries.select(
        (F.col("pos") + 1).alias("department_pos"), "entry.department", F.coalesce("entry.units", no_units).alias("units")
    )


def read_exports(spark: SparkSession, folder: str, manifest_path: str, as_of) -> Frames:
    """Bookings, prescriptions and units of the run ``as_of`` from raw files."""
    # A workbook is decoded once and stored: its rows are needed several times.
    grid = saved(read_workbooks(spark, folder), "decoded")

    def rows(prefix: str, layout: SheetLayout) -> DataFrame:
        framed = framed_rows(grid.filter(F.col("source_file").startswith(prefix)), layout)
        return pick_columns(framed, layout.columns).withColumn("export_date", as_date(as_of))

    return Frames(
        bookings=rows(BOOKING_FOLDER, BOOKING_LAYOUT),
        prescriptions=rows(PRESCRIPTION_FOLDER, PRESCRIPTION_LAYOUT),
        cabinets=None,
        unit_manifest=read_manifest(spark, manifest_path),
    )
