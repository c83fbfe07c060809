"""From hand-built workbooks and a JSON manifest to every cell of the four reports."""

from __future__ import annotations

import json
import os
from xml.sax.saxutils import escape
from rxaudit.sources.cells import column_index
from rxaudit.sources.raw_exports import read_exports, read_manifest
from tests.test_golden import AS_OF, BOOKINGS, PRESCRIPTIONS
from tests.test_workbooks import workbook

# Made up for the test; the job must never read the logins.
MANIFEST = {
    "departments": [
        {"department": "Д1", "units": [{"name": "ОСП 1 А", "login": "u1", "password": "x"}, {"name": "ОСП 1 Б", "login": "u2"}]},
        {"department": "Д2", "units": [{"name": "ОСП 12"}, {"name": "ЦАОП"}, {"name": "Филиал ОСП 3"}]},
        {"department": "Д3", "units": []},
        {"department": "Д4"},
    ]
}


def sheet(rows: list[dict[str, str | None]], first: int, footer: int) -> bytes:
    """Rows as {column letter: text} between a banner and a footer."""
    around = {"A": "служебная строка"}
    placed = [around] * (first - 1) + rows + [around] * footer
    xml = ""
    for number, row in enumerate(placed, start=1):
        cells = sorted((column_index(letter), letter, text) for letter, text in row.items() if text is not None)
        xml += f'<row r="{number}">' + "".join(
            f'<c r="{letter}{number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>' for _, letter, text in cells
        ) + "</row>"
    return workbook(xml)


def write(folder: str, name: str, content: bytes) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(content)


def raw_exports(folder: str) -> str:
    """The run worked out by hand, as files; the path of its manifest."""
    bookings = [
        {"A": branch, "C": "К1", "H": raw, "K": time, "O": status} for _, branch, raw, time, status in BOOKINGS
    ]
    write(folder, f"appt/{AS_OF}/4172-000.xlsx", sheet(bookings, 4, 4))
    write(folder, f"appt/{AS_OF}/4175-000.xlsx", sheet([], 4, 4))
    for unit in {p[1] for p in PRESCRIPTIONS} | {"Чужой"}:
        rows = [
            {"C": f"s{n}", "D": day, "E": "Врач В. В.", "I": f"100-000-{n:03d} 00", "L": name, "X": "1"}
            for n, of, day, name in PRESCRIPTIONS if of == unit or unit == "Чужой"
        ]
        write(folder, f"rx/{AS_OF}/{unit}-000.xlsx", sheet(rows, 13, 18))
    write(folder, "manifest.json", json.dumps(MANIFEST, ensure_ascii=False).encode())
    return os.path.join(folder, "manifest.json")


def test_manifest_leaves_out_the_logins(spark, scratch):
    write(scratch, "m.json", json.dumps(MANIFEST, ensure_ascii=False, indent=1).encode())
    units = read_manifest(spark, f"{scratch}/m.json")
    assert units.schema["units"].dataType.elementType.names == ["name"]
    assert [(r.department_pos, r.department, len(r.units)) for r in units.collect()] == [(1, "Д1", 2), (2, "Д2", 3), (3, "Д3", 0), (4, "Д4", 0)]
