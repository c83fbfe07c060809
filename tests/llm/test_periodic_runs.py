"""Runs against a brute-force search."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st

from rxaudit.llm import periodic_runs


def smallest_period(words) -> int:
    return next(p for p in range(1, len(words) + 1) if all(words[i] == words[i - p] for i in range(p, len(words))))


def plain_runs(words, least_words: int, least_periods: int) -> set[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(least_words, least_periods * period) and smallest_period(words[start:stop]) == period:
                found.add((start, stop - start, period))
            start = stop - period + 1
    return found


@given(st.lists(st.integers(1, 3), min_size=1, max_size=60))
def test_all_runs_of_two_periods(symbols):
    assert periodic_runs.runs_in(symbols, 2, 2) == plain_runs(symbols, 2, 2)


def made_up_text(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randrange(1, 6)):
        words += [f"w{rng.randrange(30)}" for _ in range(rng.randrange(40))]
        root = [f"w{rng.randrange(3)}" for _ in range(rng.randrange(1, 40))]
        words += (root * 9)[: rng.randrange(len(root) * 8)]
    return words


def test_runs_in_texts_with_planted_repeats():
    rng = random.Random(4)
    for _ in range(150):
        words = made_up_text(rng)
        got = periodic_runs.runs_of(words)
        assert got == sorted(plain_runs(words, 24, 3), key=lambda r: (r[0], r[2]))


def test_document_digests(spark):
    rng = random.Random(6)
    sep = [" ", "\n", "\t ", " \r\n"]
    texts = [None, "", " \n", "a\xa0b " * 30, "x " * 40_000, *("".join(w + rng.choice(sep) for w in made_up_text(rng)) for _ in range(30))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row in periodic_runs.document_runs(docs).collect():
        words = [w for w in (texts[row["doc_id"]] or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        runs = sorted(plain_runs(words, 24, 3), key=lambda r: (r[0], r[2])) if len(words) < 10_000 else [(0, len(words), 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert tuple(row)[1:6] == (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2])
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic_runs.document_runs(docs.limit(0)).count() == 0
