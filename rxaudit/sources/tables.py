"""Landing tables: where they live and how they are read.

All tables are Parquet, read with their declared schemas; Catalyst prunes
columns and pushes filters (``export_date``, ``source_file``) into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Declared schemas: reads skip footer inference and fail loudly on drift.
TABLE_DDL = {
    "bookings": (
        "source_file string, row_no long, export_date date, exported_at timestamp_ntz, "
        "branch string, cabinet string, patient_raw string, appointment_time string, "
        "status string"
    ),
    "prescriptions": (
        "source_file string, row_no long, export_date date, exported_at timestamp_ntz, "
        "serial_no string, issue_date string, doctor_name string, snils string, "
        "patient_name string, category_code string, address string, drug string, "
        "quantity double"
    ),
    "export_cells": "source_file string, row_no long, cells array<string>",
    "unit_manifest": (
        "department_pos int, department string, units array<struct<name: string>>"
    ),
    "cabinets": "cabinet_id string, cabinet string, branch string, in_scope boolean",
}
TABLE_NAMES = tuple(TABLE_DDL)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landing table, ``<data_dir>/<name>.parquet``."""
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(TABLE_DDL[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The landing tables of one deployment, read lazily."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def bookings(self) -> DataFrame:
        return self.table("bookings")

    @property
    def prescriptions(self) -> DataFrame:
        return self.table("prescriptions")

    @property
    def export_cells(self) -> DataFrame:
        return self.table("export_cells")

    @property
    def unit_manifest(self) -> DataFrame:
        return self.table("unit_manifest")

    @property
    def cabinets(self) -> DataFrame:
        return self.table("cabinets")


@dataclass(frozen=True)
class Frames:
    """The same tables as ``Feeds``, given as DataFrames (e.g. landed by a stream).

    Without ``cabinets``, the bookings of all offices count.
    """

    bookings: DataFrame
    prescriptions: DataFrame
    cabinets: DataFrame | None
    unit_manifest: DataFrame
