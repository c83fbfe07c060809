"""From raw documents to tokens: the corpus preparation pipeline.

Each stage gets all documents that the one before it kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.llm.byte_bpe import decode_ids, encode_texts
from rxaudit.llm.decontamination import drop_leaking
from rxaudit.llm.line_quality import judge_documents
from rxaudit.llm.personal_data import redact_documents
from rxaudit.llm.simhash import keep_one_per_group
from rxaudit.sources.storage import saved

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The documents with a new text, and its length where that changed."""
    changed = ~text.eqNullSafe(F.col("text"))
    length = F.when(changed, F.char_length(text).cast("long")).otherwise(F.col("n_chars"))
    return docs.select(
        "doc_id", text.alias("text"), "lang", "source", length.alias("n_chars")
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines of the others."""
    judged = judge_documents(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    return _with_text(judged, F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    redacted = redact_documents(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ``intact`` tells that its ids decode to the same bytes."""
    encoded = decode_ids(encode_texts(docs))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("intact")
    )


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
