"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language, most frequent
first.  A document gets the language whose profile is nearest by out-of-place
distance: for each of the document's own frequent n-grams, how many ranks lie
between its places in both lists, or the full length if the profile lacks it.

Learning counts n-grams per task and language before anything is shuffled; what
reaches the driver is one profile of fixed length per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

PROFILE_LENGTH = 300
UNKNOWN = "und"
FOLDS = 5
# Distinct n-grams a task holds before it passes its counts on.
COUNTS_HELD = 500_000

Profiles = dict[str, np.ndarray]


@cache
def _letters() -> np.ndarray:
    """Per code point: whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_codes(text: str) -> np.ndarray:
    """Codes of all 1- to 3-grams of the text's words; empty without a letter.

    Letters are lower-cased; anything else is a word end, written as one space
    that n-grams may begin or end with.  A code packs 21 bits per character.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    letters = _letters()[points]
    if not letters.any():
        return np.zeros(0, dtype=np.int64)
    points = np.concatenate(([32], np.where(letters, points, 32), [32]))
    spaces = points == 32
    points = points[~(spaces & np.concatenate(([False], spaces[:-1])))]
    single = points[points != 32]
    pairs = (points[:-1] << 21) | points[1:]
    triples = (pairs[:-1] << 21) | points[2:]
    return np.concatenate((single, pairs, triples[points[1:-1] != 32]))


def most_frequent(codes: np.ndarray, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent codes, most frequent first; of equal ones the smaller code."""
    grams, counts = np.unique(codes, return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", length: int = PROFILE_LENGTH) -> Profiles:
    """A profile for every language in ``labelled``, from all its texts.

    Rows with a null text or language teach nothing.  Of equally frequent n-grams
    the one with the smaller code ranks first.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def release() -> Iterator[pd.DataFrame]:
            for name, (grams, counts) in held.items():
                yield pd.DataFrame({"lang": name, "gram": grams, "n": counts})
            held.clear()

        for batch in batches:
            for start in range(0, len(batch), 500):
                for name, texts in batch.iloc[start : start + 500].groupby("lang")["text"]:
                    grams, counts = np.unique(ngram_codes("\n".join(texts)), return_counts=True)
                    if name in held:
                        both = np.concatenate((held[name][0], grams))
                        grams, places = np.unique(both, return_inverse=True)
                        counts = np.bincount(places, np.concatenate((held[name][1], counts))).astype(np.int64)
                    held[name] = (grams, counts)
            if sum(len(grams) for grams, _ in held.values()) > COUNTS_HELD:
                yield from release()
        yield from release()

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    totals = (
        rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    ranks = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = totals.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= length)
    profiles: dict[str, list] = {}
    for row in sorted(ranked.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {name: np.array(grams, dtype=np.int64) for name, grams in profiles.items()}


class Identifier:
    """Out-of-place distances of texts to a fixed set of profiles."""

    def __init__(self, profiles: Profiles, length: int = PROFILE_LENGTH):
        self.length = length
        self.names = sorted(profiles)
        self.sorted = []
        for name in self.names:
            order = np.argsort(profiles[name])
            self.sorted.append((profiles[name][order], order))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """(language, score); the score is 1 for an identical profile, 0 for a disjoint one."""
        own = most_frequent(ngram_codes(text or ""), self.length)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        places = np.arange(len(own))
        distances = []
        for grams, ranks in self.sorted:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart = np.where(grams[at] == own, np.abs(ranks[at] - places), self.length)
            distances.append(int(apart.sum()))
        best = int(np.argmin(distances))
        return self.names[best], 1 - distances[best] / (self.length * len(own))


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """Add lang_pred and score to every document.

    ``und`` with score 0 if the text is null or has no letter, or if there are no
    profiles.  At equal distance the first language by name wins.  Existing columns
    with these names are replaced.
    """
    schema = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    @F.pandas_udf(schema)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(profiles)
        for texts in batches:
            yield pd.DataFrame([identifier(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.select("*", identify(F.col(text)).alias("_identified"))
    return found.withColumns(
        {"lang_pred": F.col("_identified.lang_pred"), "score": F.col("_identified.score")}
    ).drop("_identified")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    profiles = learn_profiles(docs.filter(~held_out))
    judged = identify_languages(docs.select("doc_id", "text"), profiles)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
