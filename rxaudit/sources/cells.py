"""Ingest of decoded export sheets: one row per sheet row, cells as text.

A sheet row is *empty* when none of its cells holds a value.  The footer is
counted back from the last non-empty row of each file, so trailing styled
empty rows do not shift it; blank rows inside banners and footers count.
The per-file last row is a partial aggregate (one row per file) joined back
on the file name, so no file's rows are gathered into one task; adaptive
execution broadcasts the per-file table when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.config import BOOKING_LAYOUT, PRESCRIPTION_LAYOUT, REGISTER_LAYOUT, SheetLayout
from rxaudit.functions import file_stem

BOOKING_PREFIX = "raw/appt/"
PRESCRIPTION_PREFIX = "raw/rx/"
REGISTER_PREFIX = "raw/register/"
LAYOUTS = (
    ("booking", BOOKING_PREFIX, BOOKING_LAYOUT),
    ("prescription", PRESCRIPTION_PREFIX, PRESCRIPTION_LAYOUT),
    ("register", REGISTER_PREFIX, REGISTER_LAYOUT),
)


def column_index(letter: str) -> int:
    """0-based index of a spreadsheet column letter (A = 0, Z = 25, AA = 26)."""
    index = 0
    for ch in letter.upper():
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def cell(letter: str) -> Column:
    """Text of the cell in column ``letter``; null when the row is shorter."""
    return F.get(F.col("cells"), column_index(letter))


def has_value(cells: Column) -> Column:
    return F.coalesce(F.exists(cells, lambda x: x.isNotNull()), F.lit(False))


def framed_rows(grid: DataFrame, layout: SheetLayout) -> DataFrame:
    """Non-empty rows between the banner and the footer of each file."""
    rows = grid.filter(has_value(F.col("cells")))
    last = rows.groupBy("source_file").agg(F.max("row_no").alias("last_row"))
    return (
        rows.join(last, "source_file")
        .filter(
            (F.col("row_no") >= layout.first_data_row)
            & (F.col("row_no") <= F.col("last_row") - layout.footer_rows)
        )
        .select(*rows.columns)
    )


def pick_columns(rows: DataFrame, columns: dict, keep=("source_file", "row_no")) -> DataFrame:
    """Keep columns by sheet letter under their names, text unchanged."""
    return rows.select(*keep, *[cell(letter).alias(name) for name, letter in columns.items()])


def booking_exports(cells: DataFrame, layout: SheetLayout = BOOKING_LAYOUT) -> DataFrame:
    """Stacked booking rows of every booking export in the grid."""
    grid = cells.filter(F.col("source_file").startswith(BOOKING_PREFIX))
    return pick_columns(framed_rows(grid, layout), layout.columns)


def booking_exports_with_creation(cells: DataFrame, layout: SheetLayout = BOOKING_LAYOUT) -> DataFrame:
    """Booking rows with ``created``, the text of the cell that says when each was made."""
    grid = cells.filter(F.col("source_file").startswith(BOOKING_PREFIX))
    return pick_columns(framed_rows(grid, layout), {**layout.columns, "created": "G"})


def prescription_exports(
    cells: DataFrame, units: DataFrame, layout: SheetLayout = PRESCRIPTION_LAYOUT
) -> DataFrame:
    """Prescription rows of listed units, tagged with unit, department, position.

    Files of units missing from the manifest are skipped before their rows are
    framed: the unit dimension is joined on the file's unit name.
    """
    grid = (
        cells.filter(F.col("source_file").startswith(PRESCRIPTION_PREFIX))
        .withColumn("unit", file_stem(F.col("source_file"), all_counters=True))
        .join(units.select("unit", "department", "unit_pos"), "unit", "inner")
    )
    return pick_columns(
        framed_rows(grid, layout),
        layout.columns,
        keep=("department", "unit", "unit_pos", "source_file", "row_no"),
    )


def register_rows(cells: DataFrame, layout: SheetLayout = REGISTER_LAYOUT) -> DataFrame:
    """Rows of department register workbooks: unit, issue date, snils, patient."""
    grid = cells.filter(F.col("source_file").startswith(REGISTER_PREFIX)).withColumn(
        "department", file_stem(F.col("source_file"), all_counters=True)
    )
    return pick_columns(
        framed_rows(grid, layout), layout.columns, keep=("department", "source_file", "row_no")
    )


def _layout_of(path: Column) -> Column:
    expr = None
    for name, prefix, _ in LAYOUTS:
        expr = (F.when if expr is None else expr.when)(path.startswith(prefix), F.lit(name))
    return expr


def _by_layout(values: dict) -> Column:
    expr = None
    for name, _, _ in LAYOUTS:
        expr = (F.when if expr is None else expr.when)(F.col("layout") == name, values[name])
    return expr


def _headers_present(layout: SheetLayout) -> Column:
    """Every expected header text sits exactly in its column."""
    expr = F.lit(True)
    for letter, text in layout.headers.items():
        expr = expr & F.coalesce(cell(letter) == text, F.lit(False))
    return expr


def export_layout_checks(cells: DataFrame) -> DataFrame:
    """One row per file: layout, header check, data rows and widest row.

    ``header_ok`` holds when sheet row 1 exists and carries every expected
    header text exactly in its column.
    """
    header_match = _by_layout(
        {name: _headers_present(lay) for name, _, lay in LAYOUTS}
    )
    first = _by_layout({name: F.lit(lay.first_data_row) for name, _, lay in LAYOUTS})
    footer = _by_layout({name: F.lit(lay.footer_rows) for name, _, lay in LAYOUTS})
    rows = cells.withColumn("layout", _layout_of(F.col("source_file")))
    non_empty = has_value(F.col("cells"))
    last = (
        cells.filter(non_empty)
        .groupBy("source_file")
        .agg(F.max("row_no").alias("last_row"))
    )
    marked = rows.join(last, "source_file", "left").withColumn(
        "is_data",
        non_empty
        & (F.col("row_no") >= first)
        & (F.col("row_no") <= F.col("last_row") - footer),
    )
    return marked.groupBy("source_file", "layout").agg(
        F.coalesce(F.max(F.when(F.col("row_no") == 1, header_match)), F.lit(False)).alias(
            "header_ok"
        ),
        F.count_if(F.col("is_data")).alias("n_data_rows"),
        F.max(F.size("cells")).cast("int").alias("max_width"),
    )


def accepted_cells(cells: DataFrame, checks: DataFrame) -> DataFrame:
    """Rows of files whose header passed; the rest is stopped before ingest."""
    ok = checks.filter(F.col("header_ok")).select("source_file")
    return cells.join(ok, "source_file", "left_semi")


def rejected_files(checks: DataFrame) -> DataFrame:
    """Files stopped before ingest because their header row is wrong."""
    return checks.filter(~F.col("header_ok"))
