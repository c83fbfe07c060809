"""Byte-level BPE encoding and decoding by tree reduction.

Encoded texts form a monoid: two encoded halves join into the encoding of their
concatenation.  A text is halved until a piece is small, the pieces are encoded,
and neighbours are joined back up the tree.  Only tokens near the seam can change
in a join.  The seam's window grows on both sides until it ends where a token
boundary is certain: between a visible character and a following space or line
feed.  No match of the split pattern crosses such a place, and none looks behind
itself, so the tokens outside the window are final and only the window is encoded
again.  Decoding is plain concatenation of the tokens' bytes.

Each text is one row of an Arrow batch; nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern that cuts text into the stretches that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A visible character before a space or line feed: a certain boundary between tokens.
CERTAIN = re.compile(r"[\w.,;:!?'\"()\[\]{}|#*$%&<>/=+-](?=[ \n])")
LEAF_CHARS = 4096

Encode = Callable[[str], np.ndarray]


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@cache
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _leaf_encoder(path: str) -> Encode:
    encoding = tiktoken.Encoding(
        "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(path), special_tokens={}
    )
    return lambda text: encoding.encode_to_numpy(text, disallowed_special=())


def _last_boundary(text: str) -> int:
    """Start of the shortest tail that begins at a certain boundary, or 0."""
    window = 64
    while True:
        start = max(0, len(text) - window)
        ends = [found.end() for found in CERTAIN.finditer(text, start)]
        if ends:
            return ends[-1]
        if start == 0:
            return 0
        window *= 2


def _first_boundary(text: str) -> int:
    """End of the shortest head that ends at a certain boundary, or the length."""
    found = CERTAIN.search(text)
    return found.end() if found else len(text)


def join_encoded(
    left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray, encode: Encode
) -> np.ndarray:
    """The encoding of ``left + right`` from the encodings of both."""
    start, end = _last_boundary(left), _first_boundary(right)
    tail, head = left[start:], right[:end]
    kept_left = len(left_ids) - len(encode(tail))
    return np.concatenate([left_ids[:kept_left], encode(tail + head), right_ids[len(encode(head)):]])


def encode_by_halves(text: str, encode: Encode, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of one text, by joining the encodings of its halves."""
    if len(text) <= max(1, leaf_chars):
        return encode(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    return join_encoded(
        left, encode_by_halves(left, encode, leaf_chars),
        right, encode_by_halves(right, encode, leaf_chars), encode,
    )


def encode_texts(
    docs: DataFrame,
    ranks_path: str | None = None,
    text: str = "text",
    output: str = "token_ids",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add ``output``, the token ids of the whole text as an array of integers.

    A null text is encoded as an empty one: no ids.  Strings that look like
    special tokens are ordinary text.  An existing column ``output`` is replaced.
    """
    path = ranks_path or default_ranks_path()

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        encode = _leaf_encoder(path)
        parts = [encode_by_halves(t.as_py() or "", encode, leaf_chars) for t in texts]
        offsets = np.zeros(len(parts) + 1, dtype=np.int32)
        np.cumsum([len(p) for p in parts], out=offsets[1:])
        flat = np.concatenate(parts) if parts else np.zeros(0)
        return pa.ListArray.from_arrays(offsets, pa.array(flat.astype(np.int32)))

    return docs.withColumn(output, ids(F.col(text)))


def decode_ids(
    docs: DataFrame, ranks_path: str | None = None, ids: str = "token_ids", output: str = "decoded"
) -> DataFrame:
    """Add ``output``, the bytes that the ids in column ``ids`` stand for.

    Null or no ids give no bytes; a null or unknown id inside is an error.
    """
    path = ranks_path or default_ranks_path()

    @F.arrow_udf(BinaryType())
    def decoded(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        tokens = _token_bytes(path).take(flat)
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        # The taken tokens lie end to end, so a text is one slice of their bytes.
        _, starts, data = tokens.buffers()
        starts = np.frombuffer(starts, dtype=np.int32, count=len(tokens) + 1) if len(tokens) else np.zeros(1, np.int32)
        counts = np.zeros(len(lists) + 1, dtype=np.int64)
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        np.cumsum(lengths, out=counts[1:])
        offsets = pa.py_buffer(starts[counts].astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, offsets, data or pa.py_buffer(b"")])

    return docs.withColumn(output, decoded(F.col(ids)))


@cache
def _token_bytes(path: str) -> pa.Array:
    ranks = _ranks(path)
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def token_digests(spark, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, ranks_path).drop("text")
    return decode_ids(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
