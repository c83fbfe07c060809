"""Reconciliation of prescription-office bookings against issued prescriptions.

The package turns spreadsheet exports of two operational feeds (appointment
bookings of the prescription offices, and subsidised prescriptions issued by
outpatient units) into worklists and compliance rates.  Every function is a
DataFrame or Column transformation, so the whole pipeline is one lazy Spark
plan that Catalyst optimises and the cluster executes.

Layout:

* ``functions``  - Column expressions: name keys, date parsing, rates, rules.
* ``sources``    - landing tables, workbook codec, ingest of sheet grids.
* ``operators``  - cleaning, keep-first, matching and aggregation steps.
* ``plans``      - the reports, history backfills and quality checks.
* ``streaming``  - incremental landing and continuously updated results.
"""

from rxaudit.config import DEFAULT_AS_OF, Presets

__all__ = ["DEFAULT_AS_OF", "Presets"]
