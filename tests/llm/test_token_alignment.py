"""Alignment of two tokenisers, against a plain version with public libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rxaudit.llm import token_alignment

# Texts made up for the test.
TEXTS = [
    None, "", " ", "  two  spaces ", "word", "Straße, naïve café; 東京 🙂", "a\tb\r\nc\x00d", "<|endoftext|> <s> </s> <unk>",
    "▁ is not a space", "aaaa" * 3000, "the quick brown fox " * 900, "the quick brown fox", "the quick brown fox", "ﬁne ligature",
]


def byte_alphabet() -> dict[str, int]:
    """The letters that a byte-level vocabulary file writes for bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def plain_alignment(texts: list[str | None], folder: str) -> list[tuple]:
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_alphabet()
    rows, counts = [], Counter()
    for text in texts:
        left = a.encode(" " + (text or ""), add_special_tokens=False)
        left = [(i, bytes(letters[c] for c in t)) for i, t in zip(left.ids, left.tokens)]
        right = []
        for i in b.encode(text or ""):
            piece = b.id_to_piece(i)
            right.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in left) != whole or b"".join(t for _, t in right) != whole:
            left = right = []
        ends = lambda tokens: np.cumsum([len(t) for _, t in tokens]).tolist()
        a_ends, b_ends = ends(left), ends(right)
        common = sorted(set(a_ends) & set(b_ends))
        links = [(left[a_ends.index(e)][0], right[b_ends.index(e)][0]) for e in common]
        groups, low = [], 0
        for end in common:
            inside = lambda tokens, places: ",".join(str(i) for (i, _), e in zip(tokens, places) if low < e <= end)
            groups.append(inside(left, a_ends) + "|" + inside(right, b_ends))
            low = end
        counts.update(links)
        rows.append((len(left), len(right), links, ";".join(groups)))
    best = {}
    for (_, i), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (
            n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, links, groups in rows
    ]


def test_alignments_equal_a_plain_version(spark, scratch):
    texts = [t if not t or len(t) < 5000 else t[:4000] for t in TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.document_alignments(spark, scratch).collect()}
    assert got == dict(enumerate(plain_alignment(texts, os.environ["TOKENIZER_DIR"])))


def test_long_texts_and_extra_columns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, alignment string")
    aligned = token_alignment.align_documents(docs)
    assert aligned.columns == docs.columns
    for row in aligned.collect():
        found = row["alignment"]
        if found["a_ids"]:
            assert (found["a_cuts"][-1], found["b_cuts"][-1]) == (len(found["a_ids"]), len(found["b_ids"]))
    assert token_alignment.align_documents(docs.limit(0)).count() == 0


@given(st.lists(st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=12), st.lists(st.integers(1, 3), min_size=1, max_size=12)), max_size=5), st.integers(1, 6))
def test_lockstep_merge_finds_all_common_ends(texts, lane):
    a, b, starts = [], [], []
    for left, right in texts:
        # Both tokenisations cover the same bytes.
        left, right = left + [1 + max(0, sum(right) - sum(left))], right + [1 + max(0, sum(left) - sum(right))]
        starts.append(len(a))
        a, b = a + left, b + right
    a_ends, b_ends = np.cumsum(a, dtype=int), np.cumsum(b, dtype=int)
    got = token_alignment.merge_in_lockstep(a_ends, b_ends, np.array(starts, dtype=int), lane)
    common = np.intersect1d(a_ends, b_ends)
    assert a_ends[got[0]].tolist() == common.tolist() == b_ends[got[1]].tolist()
