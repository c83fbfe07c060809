"""SimHash near-duplicates, with candidates pruned by the pigeonring principle.

A 64-bit fingerprint is cut into a ring of segments.  If two fingerprints differ
in at most t bits, then from some segment on every chain of l consecutive
segments differs in at most l * t / m bits, with m segments in all.  So the first
segment of the chain differs in at most t / m bits: that is an equality join,
once each fingerprint is looked up with those few bits flipped.  The longer chains
are a filter inside the join, and only pairs that pass get the full check.

Equal fingerprints are one entry of the search, so thousands of copies cost as
much as one document.  Groups are the connected components of the links.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rxaudit.operators.components import connected_components
from rxaudit.sources.storage import saved

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 3
HASH_SEED = 42
BITS = 64

_LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
# str.split() also splits at other Unicode white space; words end at these six only.
_WORD_ENDS = str.maketrans({c: " " for c in "\t\n\x0b\x0c\r"})


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> list[str]:
    """Every run of ``size`` words, repeats included; all words if there are fewer."""
    words = [w for w in (text or "").translate(_LOWER_ASCII).translate(_WORD_ENDS).split(" ") if w]
    if not words:
        return []
    return [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit number; zero without words."""
    hashes = [xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles(text, size)]
    if not hashes:
        return 0
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def add_fingerprints(
    docs: DataFrame, text: str = "text", output: str = "fingerprint", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the SimHash of every whole text as a long; a null text counts as empty."""

    @F.pandas_udf(LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(output, prints(F.col(text)))


def ring(segments: int) -> list[tuple[int, int]]:
    """(lowest bit, number of bits) of each segment."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _mask(low: int, size: int) -> int:
    value = ((1 << size) - 1) << low
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _keys(value: Column, segments: int, flips: int) -> Column:
    """(start, key) of each segment, with up to ``flips`` of its bits flipped."""
    keys = []
    for start, (low, size) in enumerate(ring(segments)):
        part = value.bitwiseAND(F.lit(_mask(low, size)))
        for count in range(flips + 1):
            for places in combinations(range(low, low + size), count):
                flip = sum(1 << p for p in places)
                flip -= (1 << BITS) if flip >= 1 << (BITS - 1) else 0
                keys.append(F.struct(F.lit(start).alias("start"), part.bitwiseXOR(F.lit(flip)).alias("key")))
    return F.explode(F.array(*keys))


def linked_fingerprints(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """(a, b), a < b: all pairs of distinct fingerprints at most ``max_distance`` apart.

    ``prints`` has one row per ``fingerprint``.  Fewer segments make longer, more
    selective keys and more look-ups; the result is the same.
    """
    flips = math.floor(max_distance / segments)
    probe = prints.select(F.col("fingerprint").alias("a"), _keys(F.col("fingerprint"), segments, flips).alias("k"))
    index = prints.select(F.col("fingerprint").alias("b"), _keys(F.col("fingerprint"), segments, 0).alias("k"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for start in range(segments):
        kept = F.lit(True)
        for length in range(2, segments):
            covered = [ring(segments)[(start + i) % segments] for i in range(length)]
            mask = 0
            for low, size in covered:
                mask |= _mask(low, size)
            budget = math.floor(length * max_distance / segments)
            kept = kept & (F.bit_count(differing.bitwiseAND(F.lit(mask))) <= budget)
        chains = chains | ((F.col("p.k.start") == start) & kept)
    matched = (
        (F.col("p.k.start") == F.col("i.k.start"))
        & (F.col("p.k.key") == F.col("i.k.key"))
        & (F.col("a") < F.col("b"))
        & chains
        & (F.bit_count(differing) <= max_distance)
    )
    return probe.alias("p").join(index.alias("i"), matched).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> tuple[DataFrame, DataFrame]:
    """(prints, groups): the documents' fingerprints, and the group of each.

    ``prints`` has ``key`` and ``fingerprint`` for every row of ``docs``;
    ``groups`` has one row per fingerprint with ``group_id``, common to all linked
    ones, and ``component_id``, the least key of the group (null if all are).
    Texts without words share the fingerprint zero and are linked like any other.
    """
    prints = saved(
        add_fingerprints(docs.select(key, text), text, "fingerprint", shingle_words).select(key, "fingerprint"),
        "fingerprints",
    )
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    links = linked_fingerprints(distinct, max_distance)
    members = connected_components(links, "a", "b")
    grouped = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group_id")
    )
    least = grouped.groupBy("group_id").agg(F.min("least").alias("component_id"))
    return prints, grouped.join(least, "group_id").select("fingerprint", "group_id", "component_id")


def keep_one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without near-duplicates: the one with the least key stays.

    Different texts with the same key, or without one, are told apart by a digest
    of the text.  Of rows with the same key and text one stays.  Columns are those
    of ``docs``.
    """
    digest = F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    # A null key sorts last, so it stays only where no other row of the group has a key.
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), digest.alias("digest"))
    _, groups = near_duplicate_groups(docs.select(row.alias("_row"), F.col(text).alias("_text")), "_text", "_row")
    stay = groups.select(F.col("component_id.key").alias("_stays"), F.col("component_id.digest").alias("_text_of")).distinct()
    rows = docs.withColumn("_digest", digest)
    kept = rows.join(stay, F.col(key).eqNullSafe(F.col("_stays")) & (F.col("_digest") == F.col("_text_of")), "left_semi")
    return kept.dropDuplicates([key, "_digest"]).drop("_digest")


def document_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    prints, groups = near_duplicate_groups(docs)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
