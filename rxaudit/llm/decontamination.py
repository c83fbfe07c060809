"""Benchmark leaks in documents, paraphrased ones included.

1. Benchmark passages become TF-IDF vectors, with document frequencies counted
   over the whole corpus, and a randomised SVD gives their latent space: every
   iteration is one pass of partial sums over the passages.
2. Each document is folded into that space window by window, with windows fitted
   to the length of the passages.  Windows whose cosine to a passage is high enough
   are candidates.
3. So are windows that share enough three-word runs with a passage.  A copy with no
   more than the allowed share of words replaced or left out always does, however
   common its words are and whatever surrounds it.
4. A candidate is a leak if the longest common subsequence covers enough of the
   passage, and if either it is near-verbatim or it also holds the answer.

The benchmark is a query set: it is taken in blocks of passages, so what a task
holds (vocabulary, basis and vectors of one block) has a fixed bound, and all
documents are read against each block.  Passages are short runs of an item, so a
long item does not outgrow a window.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")

LEAST_WORDS = 8          # shorter items have to occur word for word
PASSAGE_WORDS = 64       # items are cut into passages of at most so many words
BLOCK_PASSAGES = 20_000  # passages held against the documents at a time
RANK = 128               # latent dimensions
ITERATIONS = 2
LEAST_WEIGHT = 0.1       # of a word that all documents have
STEPS = (8, 16, 32)      # words between windows, for passages of up to twice as many words
WINDOW_STEPS = 3         # steps that a window covers
WINDOWS = 4096           # windows compared with the passages at a time
SEARCHED_CHARS = 1_000_000  # text searched at a time; a longer text is searched whole
SEED_WORDS = 3
LEAST_COSINE = 0.6
LEAST_OVERLAP = 0.8      # share of a passage's words in the common subsequence
RUN_WORDS = 5
LEAST_RUNS = 0.5         # share of five-word runs that makes a match near-verbatim
ANSWER_WORDS = 5


def words_of(text: str | None) -> list[str]:
    """Lower-cased words of letters and digits."""
    return WORD.findall((text or "").lower())


@dataclass
class Passage:
    item: object
    words: list[str]
    answer: list[str]


def passages_of(item: object, text: str | None, answer: str | None = None) -> list[Passage]:
    """The item in runs of nearly equal length; none if it is too short.

    The answer, where none is given, is the last words of the run.
    """
    words = words_of(text)
    if len(words) < SEED_WORDS:
        return []
    count = math.ceil(len(words) / PASSAGE_WORDS)
    cuts = [len(words) * i // count for i in range(count + 1)]
    return [Passage(item, w, words_of(answer) or w[-ANSWER_WORDS:]) for w in (words[a:b] for a, b in zip(cuts, cuts[1:]))]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of the table per bit operation."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def document_frequencies(docs: DataFrame, text: str, vocabulary: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""
    size = len(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                counts.update(vocabulary.keys() & set(words_of(value)))
                counts[None] += 1
        yield pd.DataFrame({"word": [size if w is None else vocabulary[w] for w in counts], "n": list(counts.values())})

    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n"))
    found = np.zeros(size + 1)
    for word, n in rows.collect():
        found[word] = n
    return found[:size], int(found[size])


def latent_basis(vectors: DataFrame, words: int, rank: int = RANK, iterations: int = ITERATIONS) -> np.ndarray:
    """Leading right singular vectors of the rows in ``vectors``, as (words, rank).

    ``vectors`` has ``ids`` and ``weights``, one sparse row per passage.  Subspace
    iteration from a random start: each pass maps the current basis through the
    matrix and back, as partial sums per task of one small matrix.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((words, min(rank, words))))[0]
    for _ in range(iterations + 1):

        def passed(batches: Iterator[pd.DataFrame], basis=basis) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(basis)
            for batch in batches:
                for ids, weights in zip(batch["ids"], batch["weights"]):
                    total[ids] += np.outer(weights, weights @ basis[ids])
            yield pd.DataFrame({"part": [total.astype(np.float64).tobytes()]})

        total = np.zeros_like(basis)
        for row in vectors.mapInPandas(passed, "part binary").toLocalIterator():
            total += np.frombuffer(row["part"]).reshape(basis.shape)
        basis = np.linalg.qr(total)[0]
    return basis


def run_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``SEED_WORDS`` words; different runs rarely share one."""
    keys = np.zeros(max(0, len(ids) - SEED_WORDS + 1), dtype=np.int64)
    for i in range(SEED_WORDS):
        keys = keys * size + ids[i : i + len(keys)]
    return keys


def least_seeds(words: list[int]) -> int:
    """How many of the passage's three-word runs a copy has at least.

    Every word replaced or left out breaks up to three of them; a near-verbatim
    copy has half of the longer runs, each of which starts with one.  Short items are
    only found whole.
    """
    if len(words) < LEAST_WORDS:
        return len(words) - SEED_WORDS + 1
    lost = math.floor((1 - LEAST_OVERLAP) * len(words) + 1e-9)
    edited = len(words) - SEED_WORDS + 1 - SEED_WORDS * lost
    return max(1, min(edited, math.ceil(LEAST_RUNS * len(word_runs(words)))))


def word_runs(words: list[int]) -> set[tuple[int, ...]]:
    return {tuple(words[i : i + RUN_WORDS]) for i in range(len(words) - RUN_WORDS + 1)}


class LaidOut:
    """The words of several texts as one array of codes, -1 for unknown ones.

    Each text begins at a multiple of the longest step and has room behind it, so that no
    window reaches into the next one.
    """

    def __init__(self, texts: list[str | None], vocabulary: dict[str, int]) -> None:
        words = [words_of(text) for text in texts]
        self.lengths = np.array([len(own) for own in words], dtype=np.int64)
        longest = STEPS[-1]
        rooms = np.maximum(WINDOW_STEPS * longest, -(-(self.lengths + longest) // longest) * longest)
        self.begins = np.cumsum(rooms) - rooms
        self.ids = np.full(int(rooms.sum()), -1, dtype=np.int64)
        for begin, own in zip(self.begins.tolist(), words):
            self.ids[begin : begin + len(own)] = list(map(vocabulary.get, own, repeat(-1)))

    def windows(self, step: int) -> np.ndarray:
        """Where the windows of a step start that cover all texts with words."""
        counts = np.where(self.lengths > 0, np.maximum(1, -(-(self.lengths - WINDOW_STEPS * step + step) // step)), 0)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(self.begins, counts) + within * step


class LeakIndex:
    """One block of passages in its latent space, and their three-word runs."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        folded: np.ndarray,   # latent vector of each word
        vectors: np.ndarray,  # unit latent vector of each passage
        items: list[object],
        coded: list[tuple[list[int], list[int]]],  # words and answer of each passage
    ) -> None:
        self.vocabulary, self.items, self.coded = vocabulary, items, coded
        # Unknown words have code -1, which finds the last row.
        self.folded = np.vstack([folded, np.zeros_like(folded[:1])])
        lengths = np.array([len(words) for words, _ in coded])
        self.steps = np.array(STEPS)[np.searchsorted(2 * np.array(STEPS), lengths)]
        self.members = {step: np.flatnonzero(self.steps == step) for step in STEPS}
        self.vectors = {step: vectors[members].T for step, members in self.members.items()}
        self.least = np.array([least_seeds(words) for words, _ in coded])
        keys = [run_keys(np.array(words, dtype=np.int64), len(vocabulary)) for words, _ in coded]
        owners = np.repeat(np.arange(len(coded)), [len(k) for k in keys])
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.owners = owners[order]
        self.runs, self.first, self.times = np.unique(np.concatenate(keys)[order], return_index=True, return_counts=True)

    def near(self, laid: LaidOut) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(passages, windows, cosines) of all windows near a passage in the latent space.

        Sums of the words' vectors are made once for the shortest steps and added up for
        the longer ones.
        """
        sums = np.zeros((len(laid.ids) // STEPS[0], self.folded.shape[1]), dtype=np.float32)
        for i in range(STEPS[0]):
            sums += self.folded[laid.ids[i :: STEPS[0]]]
        for step, members in self.members.items():
            if step > STEPS[0]:
                sums = sums[::2] + sums[1::2]
            if not len(members):
                continue
            starts = laid.windows(step)
            for at in range(0, len(starts), WINDOWS):
                own = starts[at : at + WINDOWS]
                windows = sum(sums[own // step + i] for i in range(WINDOW_STEPS))
                norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", windows, windows)), 1e-9)
                cosines = (windows @ self.vectors[step]) / norms[:, None]
                window, member = np.nonzero(cosines >= LEAST_COSINE)
                yield members[member], own[window], cosines[window, member]

    def seeded(self, laid: LaidOut) -> tuple[np.ndarray, np.ndarray]:
        """(passages, windows) of all windows with enough of a passage's three-word runs."""
        keys = run_keys(laid.ids, len(self.vocabulary))
        places = np.searchsorted(self.runs, keys)
        hits = np.flatnonzero(self.runs[np.minimum(places, len(self.runs) - 1)] == keys)
        times = self.times[places[hits]]
        # One row per hit and passage that has the run.
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        passages = self.owners[np.repeat(self.first[places[hits]], times) + nth]
        steps = self.steps[passages]
        hits = np.repeat(hits, times)
        text = np.searchsorted(laid.begins, hits, side="right") - 1
        last = np.maximum(0, -(-(laid.lengths[text] - WINDOW_STEPS * steps) // steps))
        # Windows are searched with half a step more on either side, so a word is in four of them.
        newest = (hits - laid.begins[text] + steps // 2) // steps
        found = []
        for back in range(WINDOW_STEPS + 1):
            window = newest - back
            valid = (window >= 0) & (window <= last)
            found.append((passages * len(laid.ids) + laid.begins[text] + window * steps)[valid])
        pairs, counts = np.unique(np.concatenate(found), return_counts=True)
        owners, windows = np.divmod(pairs, max(1, len(laid.ids)))
        enough = counts >= self.least[owners]
        return owners[enough], windows[enough]

    def cosine(self, ids: np.ndarray, passage: int) -> float:
        """Cosine between the words of one window and a passage."""
        step = self.steps[passage]
        total = self.folded[ids].sum(axis=0)
        own = self.vectors[step][:, np.searchsorted(self.members[step], passage)]
        return float(total @ own / max(np.linalg.norm(total), 1e-9))

    def leaks(self, texts: list[str | None]) -> list[list[tuple[object, float, float]]]:
        """(item, cosine, overlap) of each item that each text leaks, best match each."""
        laid = LaidOut(texts, self.vocabulary)
        candidates: dict[tuple[int, int], float | None] = dict.fromkeys(zip(*(side.tolist() for side in self.seeded(laid))))
        for near in self.near(laid):
            candidates.update(((passage, start), cosine) for passage, start, cosine in zip(*(side.tolist() for side in near)))
        found: list[dict[object, tuple[float, float]]] = [{} for _ in texts]
        for (passage, start), cosine in candidates.items():
            words, answer = self.coded[passage]
            step = int(self.steps[passage])
            text = int(np.searchsorted(laid.begins, start, side="right")) - 1
            begin = int(laid.begins[text])
            end = begin + int(laid.lengths[text])
            ids = laid.ids[max(begin, start - step // 2) : min(end, start + WINDOW_STEPS * step + step // 2)]
            window = ids.tolist()
            # Words in common bound the subsequence from above.
            present = set(window)
            if sum(w in present for w in words) < LEAST_OVERLAP * len(words):
                continue
            overlap = common_subsequence(words, window) / len(words)
            if overlap < LEAST_OVERLAP:
                continue
            short = len(words) < LEAST_WORDS
            if short and not any(window[i : i + len(words)] == words for i in range(len(window))):
                continue
            if (short or not self._verbatim(words, window)) and common_subsequence(answer, window) < LEAST_OVERLAP * len(answer):
                continue
            item = self.items[passage]
            if cosine is None:
                cosine = self.cosine(laid.ids[start : min(end, start + WINDOW_STEPS * step)], passage)
            found[text][item] = max(found[text].get(item, (0.0, 0.0)), (overlap, cosine))
        return [[(item, cosine, overlap) for item, (overlap, cosine) in sorted(own.items(), key=str)] for own in found]

    @staticmethod
    def _verbatim(words: list[int], window: list[int]) -> bool:
        own = word_runs(words)
        return len(own & word_runs(window)) >= LEAST_RUNS * len(own)


def build_index(docs: DataFrame, text: str, passages: list[Passage]) -> LeakIndex:
    """Latent space and word codes of one block of passages."""
    terms = dict.fromkeys(w for p in passages for w in (*p.words, *p.answer))
    vocabulary = {w: i for i, w in enumerate(terms)}
    frequency, n_docs = document_frequencies(docs, text, vocabulary)
    # Never zero: a passage copied into most documents makes its own words common.
    idf = np.maximum(np.log((n_docs + 1) / (frequency + 1)), LEAST_WEIGHT)
    rows = []
    for p in passages:
        counts = Counter(vocabulary[w] for w in p.words)
        ids = np.array(list(counts))
        weights = np.array(list(counts.values())) * idf[ids]
        rows.append((ids.tolist(), (weights / max(np.linalg.norm(weights), 1e-9)).tolist()))
    spark = docs.sparkSession
    vectors = spark.createDataFrame(rows, "ids array<int>, weights array<double>")
    folded = (latent_basis(vectors, len(vocabulary)) * idf[:, None]).astype(np.float32)
    latent = np.array([np.bincount([vocabulary[w] for w in p.words], minlength=len(vocabulary)) @ folded for p in passages])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    coded = [([vocabulary[w] for w in p.words], [vocabulary[w] for w in p.answer]) for p in passages]
    return LeakIndex(vocabulary, folded, latent.astype(np.float32), [p.item for p in passages], coded)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", output: str = "leaks") -> DataFrame:
    """Add ``output``: the benchmark items that each document leaks.

    ``benchmark`` has item_id, text and, if known, answer.  ``output`` is an array of
    (item_id, cosine, overlap), empty for clean, empty and null texts.  Items that
    are null or have fewer than ``SEED_WORDS`` words are never reported, and those under
    ``LEAST_WORDS`` only where they occur word for word, with their answer near; of repeated
    items each id is reported once.  An existing column ``output`` is replaced.
    """
    answer = "answer" if "answer" in benchmark.columns else F.lit(None).cast("string").alias("answer")
    items = benchmark.select("item_id", "text", answer)
    item_type = dict(items.dtypes)["item_id"]
    kind = f"array<struct<item_id:{item_type},cosine:double,overlap:double>>"
    from_schema = items.sparkSession.createDataFrame([], f"leaks {kind}").schema["leaks"].dataType
    found = docs.withColumn(output, F.array().cast(kind))

    block: list[Passage] = []

    def searched(found: DataFrame, passages: list[Passage]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(build_index(docs, text, passages))

        @F.pandas_udf(from_schema)
        def leaks(texts: pd.Series) -> pd.Series:
            sizes = texts.str.len().fillna(0).cumsum() // SEARCHED_CHARS
            parts = (index.value.leaks(part.tolist()) for _, part in texts.groupby(sizes))
            return pd.Series([found for part in parts for found in part], dtype=object)

        # Marked so that a filter on the result does not search every text twice.
        return found.withColumn(output, F.concat(output, leaks.asNondeterministic()(F.col(text))))

    for item in items.toLocalIterator():
        block += passages_of(*item)
        if len(block) >= BLOCK_PASSAGES:
            found, block = searched(found, block), []
    return searched(found, block) if block else found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that leak no benchmark item, with their own columns."""
    found = find_leaks(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), benchmark)
    return found.filter(F.size("leaks") == 0).select("row.*")


def leaking_documents(spark, data_dir: str) -> DataFrame:
    """Every document that leaks a benchmark item, with the items and scores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark).filter(F.size("leaks") > 0).select("doc_id", "leaks")
