"""Alignment of two tokenisations of the same text, merged in lockstep.

Tokeniser A is a byte-level BPE (a rank file), B a SentencePiece model.  Both cut
the same bytes, a space and the text, so their tokens are aligned by the byte
offsets where they end.  One state vector holds a pointer into the A tokens and one
into the B tokens for every text of a batch; each step compares all pairs of ends at
once, notes a link and a cut where they meet, moves the pointers that lie behind, and
drops the texts that are done.  A long text takes part as several lanes, each with its
own pointers, so the number of steps has a fixed bound.

Links are counted over all texts by pair of ids.  Two linked tokens end together, so
one is the end of the other: the number of pairs is bounded by the two vocabularies,
not by the texts, and their counts can be sent to every task.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxaudit.llm.batches import chunks
from rxaudit.llm.byte_bpe import SPLIT_PATTERN
from rxaudit.sources.storage import saved

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"          # how a piece writes a space
CHUNK_BYTES = 1_000_000   # text aligned at a time
LANE_TOKENS = 1024        # A tokens that one pair of pointers passes
ALIGNMENT = "struct<a_ids:array<int>,b_ids:array<int>,a_cuts:array<int>,b_cuts:array<int>>"


def default_paths() -> tuple[str, str]:
    """The rank file and the piece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, RANKS_FILE), os.path.join(folder, PIECES_FILE)


class Tokenisers(NamedTuple):
    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_lengths: np.ndarray  # bytes of each token
    b_lengths: np.ndarray
    b_bytes: list[bytes]


@cache
def load_tokenisers(ranks_path: str, pieces_path: str) -> Tokenisers:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    a_lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    a_lengths[list(ranks.values())] = [len(token) for token in ranks]
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    b_bytes = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        b_bytes.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(SPACE, " ").encode())
    return Tokenisers(encoding, pieces, a_lengths, np.array([len(b) for b in b_bytes]), b_bytes)


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, lane_tokens: int = LANE_TOKENS
) -> tuple[np.ndarray, np.ndarray]:
    """(a, b): places of the tokens that end together, in order.

    The ends are byte offsets in all texts laid end to end; ``a_starts`` has the place
    of each text's first A token.
    """
    lanes = np.union1d(a_starts, np.arange(0, len(a_ends), lane_tokens))
    lanes = lanes[lanes < len(a_ends)]
    stop = np.append(lanes[1:], len(a_ends))
    a = lanes
    passed = np.where(a > 0, a_ends[a - 1], 0)
    b = np.searchsorted(b_ends, passed, side="right")
    a_linked, b_linked = np.zeros(len(a_ends), dtype=bool), np.zeros(len(b_ends), dtype=bool)
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        met = a_end == b_end
        a_linked[a[met]] = True
        b_linked[b[met]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        active = a < stop
        if not active.all():
            a, b, stop = a[active], b[active], stop[active]
    return np.flatnonzero(a_linked), np.flatnonzero(b_linked)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))


def align_texts(texts: list[str | None], tokenisers: Tokenisers) -> pa.StructArray:
    """The alignment of each text: ids of both tokenisers, and how many tokens of each
    come before every common end."""
    a_parts, b_parts = [], []
    nothing = np.zeros(0, dtype=np.int64)
    for text, b_ids in zip(texts, tokenisers.b.encode([t or "" for t in texts], num_threads=1)):
        whole = b"".join([tokenisers.b_bytes[i] for i in b_ids])
        # The piece model may fold characters; such texts have no common offsets.
        same = bool(text) and whole == (" " + text).encode()
        a_parts.append(tokenisers.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64) if same else nothing)
        b_parts.append(np.array(b_ids, dtype=np.int64) if same else nothing)
    a_sizes, b_sizes = np.array([len(p) for p in a_parts]), np.array([len(p) for p in b_parts])
    a_ids, b_ids = np.concatenate([nothing, *a_parts]), np.concatenate([nothing, *b_parts])
    a_stops, b_stops = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a, b = merge_in_lockstep(
        np.cumsum(tokenisers.a_lengths[a_ids]), np.cumsum(tokenisers.b_lengths[b_ids]), a_stops - a_sizes
    )
    text_of = np.searchsorted(a_stops, a, side="right")
    counts = np.bincount(text_of, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [
            _lists(a_ids, a_sizes), _lists(b_ids, b_sizes),
            _lists(a + 1 - (a_stops - a_sizes)[text_of], counts), _lists(b + 1 - (b_stops - b_sizes)[text_of], counts),
        ],
        names=["a_ids", "b_ids", "a_cuts", "b_cuts"],
    )


def _aligned(batches: Iterator[pa.RecordBatch], place: int, output: str, paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of bounded size, with the alignment of the texts in column ``place``."""
    tokenisers = load_tokenisers(*paths)
    for batch in batches:
        for part in chunks(batch, place, CHUNK_BYTES):
            column = align_texts(part.column(place).to_pylist(), tokenisers)
            yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, output])


def align_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    pieces_path: str | None = None,
    text: str = "text",
    output: str = "alignment",
) -> DataFrame:
    """Add ``output``: the ids of both tokenisers and their common ends.

    ``a_cuts[i]`` and ``b_cuts[i]`` tell how many A and B tokens end at or before the
    i-th common end.  The arrays are empty for null and empty texts, and where the
    piece model does not keep every character.  Strings that look like special tokens
    are ordinary text.  An existing column ``output`` is replaced.
    """
    paths = (ranks_path or default_paths()[0], pieces_path or default_paths()[1])
    kept = docs.drop(output)
    place = kept.columns.index(text)
    added = docs.sparkSession.createDataFrame([], f"`{output}` {ALIGNMENT}").schema

    return kept.mapInArrow(lambda batches: _aligned(batches, place, output, paths), StructType([*kept.schema.fields, *added.fields]))


def _flat(column: pa.StructArray, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list field laid end to end, and the offsets of the rows."""
    lists = column.field(name)
    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), offsets


def _decimal_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0 to size - 1, left-aligned, and how many each has."""
    texts = [str(i).encode() for i in range(size)]
    width = len(texts[-1]) + 1  # room for a separator
    return np.array(texts, dtype=f"S{width}").view(np.uint8).reshape(size, width), np.array([len(t) for t in texts])


def group_texts(column: pa.StructArray) -> Iterator[memoryview]:
    """The groups between common ends of each row as ``a1,a2|b1;a3|b2,b3``."""
    a_ids, a_rows = _flat(column, "a_ids")
    b_ids, b_rows = _flat(column, "b_ids")
    a_cuts, rows = _flat(column, "a_cuts")
    b_cuts, _ = _flat(column, "b_cuts")
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    a_cuts, b_cuts = a_cuts + a_rows[row], b_cuts + b_rows[row]  # places in the flat ids
    # Tokens in written order: the A ids of a group, then its B ids.
    a_place = np.arange(len(a_ids)) + np.repeat(np.concatenate([[0], b_cuts[:-1]]), np.diff(a_cuts, prepend=0))
    b_place = np.arange(len(b_ids)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
    ids = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    ids[a_place], ids[b_place] = a_ids, b_ids
    after = np.full(len(ids), ord(","), dtype=np.uint8)
    after[a_place[a_cuts - 1]] = ord("|")
    after[b_place[b_cuts - 1]] = ord(";")
    digits, sizes = _decimal_table(int(ids.max(initial=0)) + 1)
    written, sizes = digits[ids], sizes[ids]
    written[np.arange(len(ids)), sizes] = after
    flat = written[np.arange(written.shape[1]) <= sizes[:, None]]
    stops = np.concatenate([[0], np.cumsum(sizes + 1)])[a_rows + b_rows]
    return (flat[start : max(start, stop - 1)].data for start, stop in zip(stops, stops[1:]))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a << 32 | b


SUMMARY = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``SUMMARY`` of the rows in batches of (row, text, alignment)."""
    for batch in batches:
        found = batch.column(2)
        a_ids, a_rows = _flat(found, "a_ids")
        b_ids, b_rows = _flat(found, "b_ids")
        a_cuts, rows = _flat(found, "a_cuts")
        b_cuts, _ = _flat(found, "b_cuts")
        n_links = np.diff(rows)
        row = np.repeat(np.arange(len(found)), n_links)
        links = _pair(a_ids[a_cuts + a_rows[row] - 1], b_ids[b_cuts + b_rows[row] - 1])
        links = links[np.lexsort((links, row))]
        first = np.flatnonzero((np.diff(links, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
        distinct = np.bincount(row[first], minlength=len(found))
        digests = [hashlib.sha256(t).hexdigest() if len(t) else "" for t in group_texts(found)]
        offsets = np.concatenate([[0], np.cumsum(distinct)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(np.diff(a_rows)), pa.array(np.diff(b_rows)), pa.array(n_links), pa.array(n_links),
                pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(links[first])),
                _lists(np.diff(first, append=len(links)), distinct),
            ],
            names=["row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
        )


def summarise_alignments(
    docs: DataFrame, key: str, ranks_path: str | None = None, pieces_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Per row: numbers of tokens, groups and links, a digest of the groups, and how
    often each pair of ids is linked (``pairs`` has A's id in the upper 32 bits).

    Texts are aligned as in ``align_documents``; the tokens don't leave the task.
    """
    paths = (ranks_path or default_paths()[0], pieces_path or default_paths()[1])
    rows = docs.select(F.col(key).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(
        lambda batches: _summaries(_aligned(batches, 1, "alignment", paths)), f"row {dict(rows.dtypes)['row']}, {SUMMARY}"
    )


def link_counts(summaries: DataFrame) -> DataFrame:
    """(pair, n): how many links over all rows hold each pair of ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, place = np.unique(batch.column(0).flatten().to_numpy(), return_inverse=True)
            n = np.bincount(place, weights=batch.column(1).flatten().to_numpy(), minlength=len(pairs))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], names=["pair", "n"])

    return summaries.select("pairs", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def document_alignments(spark, data_dir: str, ranks_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How two tokenisers agree on every document, and how usual its links are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    summaries = saved(summarise_alignments(docs, "doc_id", ranks_path, pieces_path), "alignments")
    # Bounded by the vocabularies: see the top of this module.
    counts = link_counts(summaries).toPandas().sort_values("pair")
    pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    best = counts.groupby(counts["pair"] & 0xFFFFFFFF)["n"].transform("max").to_numpy() == n
    table = spark.sparkContext.broadcast((pairs, n, best))

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def rated(links: pa.Array, times: pa.Array) -> pa.Array:
        pairs, n, best = table.value
        row = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy(zero_copy_only=False))
        place, times = np.searchsorted(pairs, links.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
        sums = np.zeros((2, len(links)), dtype=np.int64)
        np.add.at(sums[0], row, times * best[place])
        np.add.at(sums[1], row, times * n[place])
        return pa.StructArray.from_arrays([pa.array(sums[0]), pa.array(sums[1])], names=["n_best", "count_sum"])

    return summaries.withColumn("rated", rated("pairs", "times")).select(
        F.col("row").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "rated.n_best", "rated.count_sum", "groups_sha256"
    )
