"""Names that are equal or one edit apart, found by an equality join.

An edit inserts, deletes or replaces one character, or swaps two neighbours.  Two names
that close always have a spelling in common once at most one character is left out of
each.  So every name is joined under its own spelling and under each one with a character
left out, and which characters those were tells whether the names are one edit apart.
No name is compared with all others.

Spellings and names travel as 64-bit hashes; the names are fetched again for the pairs
found, and compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(name: Column, place: Column) -> Column:
    """The name without its character at ``place``, counted from 1; all of it for 0."""
    return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.char_length(name)))


def close_names(left: DataFrame, right: DataFrame, by: Sequence[str], left_name: str, right_name: str) -> DataFrame:
    """Pairs of names, equal in the columns ``by``, that are at most one edit apart.

    One row per distinct (``by``, ``left_name``, ``right_name``), which must be different
    column names, with ``edits`` 0 or 1.  A null name, or a null in ``by``, matches nothing.
    """
    def hashed(names: DataFrame, name: str, side: str) -> DataFrame:
        return names.select(*by, name).dropna().distinct().withColumn(side, F.xxhash64(*by, name))

    def spelled(names: DataFrame, name: str, side: str) -> DataFrame:
        spelling = lambda place: F.xxhash64(*by, _without(F.col(name), place))
        spellings = F.transform(F.sequence(F.lit(0), F.char_length(name)), spelling)
        return names.select(side, F.posexplode(spellings).alias(f"{side}_place", "spelling"))

    lefts, rights = hashed(left, left_name, "a"), hashed(right, right_name, "b")
    a, b = F.col("a_place"), F.col("b_place")
    whole = (a == 0) & (b == 0)
    near = (a == 0) | (b == 0) | (F.abs(a - b) <= 1)
    found = (
        spelled(lefts, left_name, "a").join(spelled(rights, right_name, "b"), "spelling")
        # Equal names share all their spellings; the whole one tells enough.
        .filter(near & ((F.col("a") != F.col("b")) | whole))
        .drop("spelling")
    )
    character = lambda name, place: F.substring(name, place, F.lit(1))
    swapped = character(F.col(left_name), a) == character(F.col(right_name), b)
    same_spelling = _without(F.col(left_name), a) == _without(F.col(right_name), b)
    equal = F.col(left_name) == F.col(right_name)
    return (
        found.join(lefts, "a")
        .join(rights, ["b", *by])
        .filter(same_spelling & ((a == 0) | (b == 0) | (a == b) | swapped))
        .select(*by, left_name, right_name, F.when(equal, 0).otherwise(1).alias("edits"))
        .distinct()
    )
