"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxaudit.llm import repeated_passages as rp


def plain_removal(rows: list[tuple[int | None, str | None]]) -> dict[tuple, tuple[list, bytes]]:
    size = rp.LEAST_BYTES
    key = lambda k: rp.NO_KEY if k is None else k
    first: dict[bytes, int] = {}
    for k, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            first[data[i : i + size]] = min(first.get(data[i : i + size], rp.NO_KEY), key(k))
    result = {}
    for k, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, dtype=bool)
        for i in range(len(data) - size + 1):
            if first[data[i : i + size]] < key(k):
                gone[i + 1 : i + size + 1] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        result[k, text] = edges, bytes(b for b, g in zip(data, gone[1:]) if not g)
    return result


def made_up_texts(rng: random.Random, n: int) -> list[str]:
    words = [f"{rng.choice(['ab', 'é', 'xyz', 'w'])}{i}" for i in range(300)]
    filler = lambda k: " ".join(rng.choices(words, k=k))
    passages = [filler(rng.randrange(8, 60)) for _ in range(8)]
    texts = []
    for _ in range(n):
        text = filler(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            at = rng.randrange(len(passage) // 2)
            text += passage[at : at + rng.randrange(30, 300)] + filler(rng.randrange(20))
        texts.append(text)
    return texts + texts[:5] + ["-" * 700, "-" * 300 + "end", "ab" * 400, passages[0], "x" * 49, "x" * 50, "x" * 51]


@pytest.mark.parametrize("popular", [50, 3])
def test_removal_matches_brute_force(spark, monkeypatch, popular):
    monkeypatch.setattr(rp, "LEAST_POPULAR", popular)
    monkeypatch.setattr(rp, "SLICE_BYTES", 3000)
    rng = random.Random(popular)
    texts = [None, "", *made_up_texts(rng, 120)]
    rng.shuffle(texts)
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)]
    rows += [(None, texts[5]), (None, texts[5]), (None, texts[9]), rows[7], (rows[8][0], texts[11])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(5)
    want = plain_removal(rows)
    got = rp.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = [[s["start"], s["stop"]] for s in r["repeats"]]
        assert (spans, bytes(r["kept"])) == want[r["doc_id"], r["text"]]
    assert sum(len(s) for s, _ in want.values()) > 50
    assert rp.remove_repeats(docs.limit(0)).count() == 0


@given(st.lists(st.integers(1, 3), min_size=1, max_size=80), st.integers(1, 9))
def test_common_prefixes(symbols, least):
    ring = np.array(symbols, dtype=np.uint8)
    order = rp.rotation_order(ring, least)
    turned = [(symbols[i:] + symbols[:i]) * 10 for i in order]
    want = [0] + [next((n for n in range(least) if a[n] != b[n]), least) for a, b in zip(turned, turned[1:])]
    assert rp.common_prefixes(ring[order - 1], least).tolist() == want


def test_equal_strings_share_an_anchor():
    rng = random.Random(8)
    shared = "".join(rng.choices("abcd ", k=rp.LEAST_BYTES))
    hashes = []
    for before in (0, 7, 90):
        text = "".join(rng.choices("efg", k=before)) + shared + "".join(rng.choices("hij", k=60))
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        place, value = rp.anchors(data, np.array([len(data)]))
        inside = (place >= before) & (place + rp.ANCHOR_BYTES <= before + rp.LEAST_BYTES)
        hashes.append(set(value[inside].tolist()))
    assert set.intersection(*hashes)


def test_only_pieces_that_may_share_a_string_are_compared():
    rng = random.Random(3)
    side = rp.LEAST_BYTES - rp.ANCHOR_BYTES
    filler = lambda letters, n: "".join(rng.choices(letters, k=n)).encode()
    anchor = filler("abcdefgh", rp.ANCHOR_BYTES)
    value = rp._hash_at(np.frombuffer(anchor + bytes(8), dtype=np.uint8), np.array([0]), rp.ANCHOR_BYTES)[0]
    alone = [filler(letters, side) + anchor + filler(letters, side) for letters in ("ijkl", "mnop")]
    assert not rp.may_share(alone, np.full(2, value)).any()
    for shared in range(side + 1):  # bytes before the anchor in a string that both pieces have
        left, right = filler("qrst", shared), filler("qrst", side - shared)
        pair = [filler(x, side - shared) + left + anchor + right + filler(x, shared) for x in ("ijkl", "mnop")]
        assert rp.may_share([*alone, *pair], np.full(4, value)).tolist() == [False, False, True, True]
    twice = [piece + anchor for piece in alone]
    assert rp.may_share(twice, np.full(2, value)).all()
