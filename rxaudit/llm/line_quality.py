"""Line-first cleaning: judge lines, drop the bad ones, reject what lost too much.

Every line is held against three rules:

* punctuation: too many of its words end in stray symbols or repeated marks;
* navigation: it is mostly short entries between separators;
* boilerplate: a short line with a stock phrase of page furniture.

Failing lines are removed.  A document is rejected when the removed lines held
too much of its text, or when it is too short or too repetitive as a whole.

Everything is an expression over the document's own row.  No row is exploded or
shuffled, so neither a long document nor a frequent line gathers anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_WORDS = 0.3    # share of a line's words that may end in stray symbols
MAX_SEPARATORS = 0.2      # share of a line's words that may be bare separators
STOCK_PHRASE_CHARS = 200  # longer lines are prose even if they hold a stock phrase
MAX_LOST = 0.3            # share of a document's characters that may be removed

# A word that ends in symbols or in repeated exclamation or question marks.
SYMBOL_WORD = r"(?:[#*$%&<>=_~^\\]|[!?]{2})(?=[\x20\x09-\x0D]|$)"
SEPARATOR = r"(?:^|(?<=[\x20\x09]))(?:[|•·»›>/-]|::)(?=[\x20\x09\x0D]|$)"
STOCK_PHRASES = (
    "accept all cookies", "all rights reserved", "click here to", "enable javascript", "javascript is disabled",
    "lorem ipsum", "privacy policy", "sign up for our newsletter", "skip to content", "terms of service",
    "terms of use", "this site uses cookies", "we use cookies",
)


def words_of(text: Column) -> Column:
    """The text's words: stretches without ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def keeps_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    A line without a word passes: it holds no text to lose.
    """
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    clean_marks = F.regexp_count(line, F.lit(SYMBOL_WORD)) <= MAX_SYMBOL_WORDS * n_words
    not_navigation = F.regexp_count(line, F.lit(SEPARATOR)) <= MAX_SEPARATORS * n_words
    furniture = (F.length(line) < STOCK_PHRASE_CHARS) & line.rlike("(?i)" + "|".join(STOCK_PHRASES))
    # Most lines have none of the marks at all; they skip the counts.
    plain = ~line.rlike(r"[#*$%&<>=_~^\\|•·»›/]|[!?]{2}|[\x20]-[\x20]")
    return (plain | (clean_marks & not_navigation)) & ~furniture


def window_hashes(words: Column) -> Column:
    """A hash of every three-word window; null for fewer words."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) >= 3, hashes)


def sorted_windows(hashes: Column) -> Column:
    """Windows with their places, sorted by hash, so that equal ones lie side by side."""
    return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))


def words_in_repeats(windows: Column) -> Column:
    """Words covered by windows that have an equal neighbour in ``windows``."""
    twice = F.filter(
        windows,
        lambda x, j: x["hash"].eqNullSafe(F.get(windows, j - 1)["hash"])
        | x["hash"].eqNullSafe(F.get(windows, j + 1)["hash"]),
    )
    spread = F.transform(twice, lambda x: F.array(x["place"], x["place"] + 1, x["place"] + 2))
    return F.size(F.array_distinct(F.flatten(spread)))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the figures, verdict and cleaned text of every document.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, and clean_text without the failing lines.  Existing columns
    of these names are replaced.  A null or empty text has no words and is not
    kept; its clean text is empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = (
        docs.select(F.struct("*").alias("row"), whole.alias("text"), words_of(whole).alias("words"),
                    F.split(whole, "\n").alias("lines"))
        .withColumn("hashes", window_hashes(F.col("words")))
        .withColumn("worded", F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("good", F.filter("lines", keeps_line))
        # Most documents repeat no window and skip the sort.
        .withColumn("windows", F.when(F.size("hashes") > F.size(F.array_distinct("hashes")),
                                      sorted_windows(F.col("hashes"))))
    )
    n_words, size = F.size("words"), F.length("text")
    repeats = F.when(F.col("windows").isNotNull(), words_in_repeats(F.col("windows"))).otherwise(0)
    figures = rows.select(
        "row",
        n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
        F.array_join("good", "\n").alias("clean_text"),
        size.alias("size"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    lost = F.col("size") - F.length("clean_text")
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # The row number is always positive.  It keeps the optimiser from copying all the
    # figures' expressions into a filter on ``kept``, which would take it minutes.
    once = F.monotonically_increasing_id() >= 0
    verdicts = {"base_failed": failed, "kept": ~failed & (lost <= MAX_LOST * F.col("size")) & once}
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (*made, *verdicts, "clean_text")]
    return figures.select(*others, *made, *[v.alias(k) for k, v in verdicts.items()], "clean_text")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Figures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_documents(docs).drop("text", "clean_text")
