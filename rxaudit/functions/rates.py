"""Percentages, rating points and the unit-to-division rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxaudit.config import DIVISION_FALLBACK, DIVISION_RULES, RATING_BANDS


def whole_percent(part: Column, total: Column, multiply_first: bool = True) -> Column:
    """Whole percent of ``part`` in ``total``, rounded half to even, as a long.

    Operand order matters in double precision and the reports differ on it:
    unit summaries compute ``100 * part / total`` (23 of 40 gives 58), the
    division dashboard ``part / total * 100`` (23 of 40 gives 57).  A zero
    total gives null.
    """
    if multiply_first:
        value = F.try_divide(part * F.lit(100), total.cast("double"))
    else:
        value = F.try_divide(part.cast("double"), total) * F.lit(100.0)
    return F.bround(value, 0).cast("long")


def rating_points(pct: Column, bands=RATING_BANDS) -> Column:
    """Points of the rating scale for a whole percent; null stays null.

    With the default bands: below 40 -> 0, 40-59 -> 1, 60-70 -> 3, above 70 -> 5.
    """
    expr = None
    for (edge, points), nxt in zip(bands, list(bands[1:]) + [None]):
        cond = pct < F.lit(nxt[0]) if nxt else F.lit(True)
        expr = (F.when if expr is None else expr.when)(cond, F.lit(points))
    return F.when(pct.isNotNull(), expr).cast("int")


def next_band(points: Column, bands=RATING_BANDS) -> tuple[Column, Column]:
    """(points of the next band, its lower percent edge); null at the top."""
    nxt_points = None
    nxt_edge = None
    for (_, points_here), (edge, points_next) in zip(bands, bands[1:]):
        nxt_points = (F.when if nxt_points is None else nxt_points.when)(
            points == F.lit(points_here), F.lit(points_next)
        )
        nxt_edge = (F.when if nxt_edge is None else nxt_edge.when)(
            points == F.lit(points_here), F.lit(edge)
        )
    return nxt_points.cast("int"), nxt_edge.cast("long")


def least_count_for_percent(edge: Column, total: Column) -> Column:
    """Least whole ``c`` whose ``bround(100 * c / total)`` reaches ``edge``.

    Rounding half to even reaches ``E`` when ``100c/t > E - 1/2``, or equals it
    and ``E`` is even; in integers ``200c > (2E-1)t`` or ``200c = (2E-1)t``.
    """
    num = (edge * 2 - 1) * total
    floor_c = F.floor(num / F.lit(200)).cast("long")
    exact_tie = (F.pmod(num, F.lit(200)) == 0) & (F.pmod(edge, F.lit(2)) == 0)
    return F.when(exact_tie, floor_c).otherwise(floor_c + 1)


def division_of(unit: Column, rules=DIVISION_RULES, fallback=DIVISION_FALLBACK) -> Column:
    """Dashboard division of a unit name; the first matching rule wins.

    Rules are anchored at the start and case-sensitive: ``ОСП 12 x`` gives
    ``ОСП 1`` (one digit), ``Филиал ОСП 3`` and ``осп 9`` give the fallback.
    """
    expr = None
    for rule in rules:
        if rule[0] == "regex":
            cond = F.coalesce(unit.rlike(rule[1]), F.lit(False))
            value = F.regexp_extract(unit, "(" + rule[1] + ")", 1)
        else:
            cond = F.coalesce(unit.startswith(rule[1]), F.lit(False))
            value = F.lit(rule[2])
        expr = (F.when if expr is None else expr.when)(cond, value)
    return expr.otherwise(F.lit(fallback))
