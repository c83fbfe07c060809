"""Plain-SQL statements of what several reports return, for DuckDB.

They restate the reports row by row with ordinary window functions and
subqueries, independently of the Spark plans, and serve as test oracles over
the same landing tables registered as views under their own names.
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from rxaudit.config import DEFAULT_AS_OF

SQL_DIR = Path(__file__).with_name("sql")
STANDALONE = "-- standalone"
HISTORY = "-- history"
FORGIVING = "-- forgiving"
# The cleaned-feed definitions that the forgiving-key variant re-declares.
_CLEAN_CTES = (
    "b_parsed", "b_rows", "b_first", "clean_b", "rx_rows", "clean_rx", "closed",
    "unit_rates", "divisions", "dashboard",
)
_FORGIVE = "nullif(trim(regexp_replace(replace(upper({}), 'Ё', 'Е'), '\\s+', ' ', 'g')), '')"


def _forgiving_prefix(prefix: str) -> str:
    """The shared definitions with name keys normalised, CTEs suffixed ``_f``."""
    body = prefix.split("\n", 2)[2]
    body = body[body.index("b_parsed AS ("):]
    booking_key = (
        "upper(tok[2] || ' ' || tok[3] || ' ' || replace(tok[4], ',', ''))"
    )
    body = body.replace(booking_key, _FORGIVE.format(booking_key))
    body = body.replace("upper(x.patient_name) AS patient_key",
                        _FORGIVE.format("x.patient_name") + " AS patient_key")
    for name in _CLEAN_CTES:
        body = re.sub(rf"\b{name}\b", f"{name}_f", body)
    return body


def _as_ctes(body: str) -> str:
    """Splice a statement's own leading WITH list after the shared prefix."""
    lines = [l for l in body.splitlines() if not l.startswith("--")]
    text = "\n".join(lines).lstrip()
    if text.upper().startswith("WITH "):
        return text[5:]
    return "_body_guard AS (SELECT 1)\n" + text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    """The statement for ``name``, with the run date filled in."""
    body = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if body.startswith(FORGIVING):
        prefix = (SQL_DIR / "_clean.sql").read_text(encoding="utf-8")
        body = "WITH\n" + prefix + ",\n" + _forgiving_prefix(prefix) + "\n" + body
    elif body.startswith(HISTORY):
        prefix = (SQL_DIR / "_history.sql").read_text(encoding="utf-8")
        body = "WITH\n" + prefix + ",\n" + _as_ctes(body)
    elif not body.startswith(STANDALONE):
        body = "WITH\n" + (SQL_DIR / "_clean.sql").read_text(encoding="utf-8") + "\n" + body
    return body.replace(":as_of", f"'{as_of.isoformat()}'")
