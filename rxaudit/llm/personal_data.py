"""Personal data in documents: exact shapes, and contexts learnt from them.

E-mail addresses, IP addresses, card and phone numbers of exact shape are the
seeds.  The words before a seed are a lexical pattern ("call me at").  Patterns and
the numbers or addresses they precede form a graph over the whole corpus, and
both sides are scored in turn: a pattern by the share of trusted instances it
precedes, an instance by its best pattern.  What a trusted pattern precedes is
then marked too, although it has no exact shape of its own.

Texts are read once, in Arrow batches; the graph holds distinct pairs only, so
copied documents add no weight and a frequent pattern is summed before a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, StringType, StructField, StructType,
)

from rxaudit.sources.storage import saved

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_SEEDS = 3        # distinct exact instances a pattern must precede
TRUSTED = 0.7          # score from which a pattern marks new instances
CONTEXT_CHARS = 60

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried once, from its first digit: other starts end alike.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE_NUMBER = re.compile(r"(?<![\w.+-])[0-9(][0-9\x20().-]*[0-9](?![\w-])")
LOOSE_DIGITS = {"card": range(12, 20), "phone": range(7, 16)}
CONTEXT_WORD = re.compile(r"[^\W\d_]+")
NOT_DIGIT = re.compile(r"[^0-9]+")

SPAN = StructType([StructField("kind", IntegerType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
MENTION = StructType([*SPAN.fields, StructField("exact", BooleanType()), StructField("pattern", StringType()),
                      StructField("instance", StringType())])


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ outwards so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        found = DOMAIN.match(text, at)
        if found:
            start = at
            while start > free and LOCAL.match(text[start - 1]):
                start -= 1
            if start < at:
                yield start, found.end()
                free = found.end()
                at = free - 1
        at = text.find("@", at + 1)


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all exact shapes, by kind, then start."""
    spans = [(0, *span) for span in emails(text)] if "@" in text else []
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append((1, *found.span()))
    for found in CARD.finditer(text):
        if found.end() - found.start() >= 16:
            digits = NOT_DIGIT.sub("", found[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *found.span()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 8 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
                spans.append((3, *found.span()))
    return spans


def pattern_before(text: str, start: int) -> str:
    """The last two words before ``start`` in its line, lower-cased; may be empty."""
    line = text[max(0, start - CONTEXT_CHARS) : start].rpartition("\n")[2]
    return " ".join(CONTEXT_WORD.findall(line)[-2:]).lower()


def mentions(text: str) -> list[tuple]:
    """Exact spans, then looser numbers outside them, each with pattern and instance."""
    spans = exact_spans(text)
    found = [(k, a, b, True, pattern_before(text, a), text[a:b].lower() if k == 0 else NOT_DIGIT.sub("", text[a:b]))
             for k, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    at = 0
    for loose in LOOSE_NUMBER.finditer(text):
        start, end = loose.span()
        if end - start < 7:
            continue
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            continue
        digits = NOT_DIGIT.sub("", loose[0])
        for kind, sizes in LOOSE_DIGITS.items():
            if len(digits) in sizes:
                found.append((KINDS.index(kind), start, end, False, pattern_before(text, start), digits))
    return found


@F.pandas_udf(ArrayType(MENTION))
def _mentions(texts: pd.Series) -> pd.Series:
    return pd.Series([mentions(t or "") for t in texts], dtype=object)


def trusted_patterns(pairs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(kind, pattern) of the patterns that precede personal data nearly always.

    ``pairs`` has distinct kind, pattern, instance and ``exact``.  Every round
    scores patterns from instances and instances from patterns.
    """
    instances = pairs.groupBy("kind", "instance").agg(F.max(F.col("exact").cast("double")).alias("belief"))
    for _ in range(rounds):
        patterns = (
            pairs.join(instances, ["kind", "instance"])
            .groupBy("kind", "pattern")
            .agg((F.sum("belief") / (F.count("belief") + 1)).alias("score"), F.sum(F.col("exact").cast("int")).alias("seeds"))
            .filter(F.col("seeds") >= LEAST_SEEDS)
        )
        instances = (
            pairs.join(patterns, ["kind", "pattern"], "left")
            .groupBy("kind", "instance")
            .agg(F.max(F.when(F.col("exact"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))).alias("belief"))
        )
    return patterns.filter(F.col("score") >= TRUSTED).select("kind", "pattern")


def row_key(key: str, text: str) -> Column:
    """Tells documents apart even if keys repeat or are null; equal rows stay equal."""
    return F.concat_ws(":", F.col(key).cast("string"), F.hex(F.xxhash64(text)))


def personal_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Spans of personal data in every document.

    Returns ``key``, ``row`` (see :func:`row_key`), ``exact`` and ``spans``: arrays of
    (kind, start, end), kinds numbered as in ``KINDS``, places in code points, ordered
    by kind and start.  ``spans`` holds the exact ones and those found by context.
    A null text has none.
    """
    read = saved(docs.select(key, row_key(key, text).alias("row"), _mentions(F.col(text)).alias("found")), "mentions")
    each = read.select("row", F.explode("found").alias("m")).select("row", "m.*").filter(F.col("pattern") != "")
    pairs = saved(each.groupBy("kind", "pattern", "instance").agg(F.max("exact").alias("exact")), "patterns")
    span = F.struct("kind", "start", "end")
    added = (
        each.filter(~F.col("exact"))
        .join(trusted_patterns(pairs), ["kind", "pattern"])
        # A number that fits two kinds is marked once.
        .groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
        .groupBy("row").agg(F.collect_list(span).alias("added"))
    )
    bare = lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    exact = F.transform(F.filter("found", lambda m: m["exact"]), bare)
    return (
        read.join(added, "row", "left")
        .withColumn("exact", exact)
        .withColumn("spans", F.when(F.col("added").isNull(), F.col("exact"))
                    .otherwise(F.sort_array(F.concat("exact", "added"))))
        .select(key, "row", "exact", "spans")
    )


def redact(text: str | None, spans) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind."""
    if text is None or spans is None or not len(spans):
        return text
    parts, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with all personal data replaced by ``[email]``, ``[ip]`` and so on.

    Other columns, null texts and texts without personal data stay as they are.
    """
    @F.pandas_udf(StringType())
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s) for t, s in zip(texts, spans)], dtype=object)

    spans = (
        personal_spans(docs, text, key)
        .filter(F.size("spans") > 0)
        .groupBy(F.col("row").alias("_row")).agg(F.first("spans").alias("_spans"))
    )
    found = docs.withColumn("_key", row_key(key, text)).join(spans, F.col("_key") == F.col("_row"), "left")
    changed = F.when(F.col("_spans").isNotNull(), redacted(F.col(text), F.col("_spans"))).otherwise(F.col(text))
    return found.withColumn(text, changed).select(*docs.columns)


def _listed(spans: str) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_spans(spark, data_dir: str) -> DataFrame:
    """Counts of exact spans per kind, their digest, and all spans of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    # Spark passes a function of two parameters the place in the array as the second.
    of_kind = lambda k: F.filter("exact", lambda s: s["kind"] == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return personal_spans(docs).select(
        "doc_id", *counts, F.sha2(_listed("exact").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
