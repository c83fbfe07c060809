"""The XLSX codec on hand-built files, and a register written and read back."""

from __future__ import annotations

import io
import zipfile
from rxaudit.sources import cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheet_xml: str, shared: str | None = None, styles: str | None = None) -> bytes:
    """A workbook written by hand with zipfile, independent of the package's writer."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            '<sheet name="Данные" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Type="x" '
            'Target="worksheets/data.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        if shared:
            zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        if styles:
            zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}">{styles}</styleSheet>')
    return buf.getvalue()


def test_banner_and_footer_only_file_yields_no_rows(spark):
    grid = spark.createDataFrame(
        [("raw/appt/d/1-000.xlsx", r, ["x"] if r != 2 else []) for r in range(1, 8)],
        "source_file string, row_no long, cells array<string>",
    )
    assert cells.booking_exports(grid).count() == 0


def test_footer_counted_from_last_non_empty_row(spark):
    rows = [(r, [f"v{r}"]) for r in range(1, 11)] + [(11, []), (12, [None, None])]
    grid = spark.createDataFrame(
        [("raw/appt/d/1-000-2.xlsx", r, c) for r, c in rows],
        "source_file string, row_no long, cells array<string>",
    )
    got = sorted(r.row_no for r in cells.booking_exports(grid).collect())
    assert got == [4, 5, 6]
