"""Person and file-name keys as Column expressions (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxaudit.config import SUMMARY_CAPTIONS


def booking_person_key(raw: Column) -> Column:
    """Name key of a booking's patient cell.

    The cell reads ``№<card> <surname> <name> <patronymic>, <birth date> ...``.
    It is split on single spaces (so a doubled space yields an empty token and
    shifts the name), tokens 2-4 are joined with one space, commas are removed
    from the fourth, and the result is upper-cased.  Fewer than four tokens, or
    a null cell, give null.
    """
    # Token i of the split on single spaces, without building the whole array.
    def token(i: int) -> Column:
        return F.substring_index(F.substring_index(raw, " ", i + 1), " ", -1)

    spaces = F.length(raw) - F.length(F.replace(raw, F.lit(" "), F.lit("")))
    key = F.upper(
        F.concat(
            token(1),
            F.lit(" "),
            token(2),
            F.lit(" "),
            F.replace(token(3), F.lit(","), F.lit("")),
        )
    )
    return F.when(spaces >= 3, key)


def prescription_person_key(name: Column) -> Column:
    """Name key of a prescription's patient: upper case, nothing else changed."""
    return F.upper(name)


def forgiving_name(name: Column) -> Column:
    """Upper case, Ё folded to Е, whitespace runs collapsed, ends trimmed.

    An empty result becomes null, so it never matches anything.
    """
    norm = F.trim(
        F.regexp_replace(F.replace(F.upper(name), F.lit("Ё"), F.lit("Е")), r"\s+", " ")
    )
    return F.when(norm != "", norm)


def normalized_snils(snils: Column) -> Column:
    """Insurance number with dashes and spaces removed."""
    return F.regexp_replace(snils, "[- ]", "")


def is_valid_snils(snils: Column) -> Column:
    """True when the normalised insurance number is exactly eleven digits."""
    return F.coalesce(normalized_snils(snils).rlike("^[0-9]{11}$"), F.lit(False))


def is_summary_row(branch: Column, captions=SUMMARY_CAPTIONS) -> Column:
    """True when the branch cell holds a summary caption, in any letter case.

    ``(?iu)`` makes the match case-insensitive for Cyrillic; a null branch is
    not a caption.
    """
    pattern = "(?iu)" + "|".join(captions)
    return F.coalesce(branch.rlike(pattern), F.lit(False))


def file_base_name(path: Column) -> Column:
    """Last path segment of a file path."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column, all_counters: bool = False) -> Column:
    """Base name without ``.xlsx`` and its trailing ``-<digits>`` counter.

    With ``all_counters`` every trailing ``-<digits>`` part is removed, which is
    how raw landing files (``<name>-<run>-<copy>.xlsx``) are named.
    """
    counter = "(-[0-9]+)*" if all_counters else "(-[0-9]+)?"
    return F.regexp_replace(file_base_name(path), counter + r"\.xlsx$", "")


def cabinet_id_of_file(path: Column) -> Column:
    """Cabinet id of a booking export: its base name up to the first ``-``."""
    return F.substring_index(file_base_name(path), "-", 1)
