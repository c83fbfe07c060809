"""Stretches of text that repeat themselves, found with suffix trees.

A run is a stretch of words with a smallest period that no neighbouring word extends.
Every run with two periods or more holds a Lyndon word of the length of its period that
is the longest one at its place, in the order of the words or in the reversed order.
So the longest Lyndon word at each place is a candidate: it is extended forwards and
backwards as far as the words repeat, and is a run if that gives enough periods.

How far two places read alike is the depth of the lowest common ancestor of two leaves
in a suffix tree.  Ukkonen's construction gives the trees of the words and of their
reversal; an Euler tour with a table of range minima answers each query in constant time.

Trees are only grown over stretches that can hold a run.  A run of at least 24 words and
three periods has each of its words in an eight-word sequence that occurs in it twice,
so words outside such sequences are left out; most texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")
LEAST_WORDS = 24
LEAST_PERIODS = 3
SEED_DOUBLINGS = 3  # sequences of 2 ** 3 words
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that no bit of a hash is lost
RUNS = "array<struct<start:long,length:long,period:long>>"

Run = tuple[int, int, int]  # start, length, period


class SuffixTree:
    """The suffix tree of a list of symbols above 0, and the tour that answers queries."""

    def __init__(self, symbols: list[int]) -> None:
        self.text = [*symbols, 0]
        self._grow()
        self.order, places, depths = self._tour()
        self.place = np.empty(len(self.text), dtype=np.int64)
        self.place[self.order] = places
        levels = [np.array(depths, dtype=np.int32)]
        while 2 ** len(levels) <= len(depths):
            half = 2 ** (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
        self.least = levels

    def _grow(self) -> None:
        """Ukkonen's construction: one symbol at a time, all suffixes so far implied."""
        text, size = self.text, len(self.text)
        children: list[dict[int, int] | None] = [{}]
        start, stop, link = [0], [0], [0]

        def add(first: int, last: int, inner: dict[int, int] | None) -> int:
            children.append(inner)
            start.append(first)
            stop.append(last)
            link.append(0)
            return len(start) - 1

        node = edge = length = pending = 0
        for at, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = at
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = add(at, size, None)
                    link[unlinked], unlinked = node, 0
                else:
                    span = stop[child] - start[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    middle = start[child] + length
                    if text[middle] == symbol:
                        length += 1
                        link[unlinked] = node
                        break
                    split = add(start[child], middle, {text[middle]: child})
                    children[node][text[edge]] = split
                    children[split][symbol] = add(at, size, None)
                    start[child] = middle
                    link[unlinked], unlinked = split, split
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - pending + 1
            link[0] = 0
        self.children, self.start, self.stop = children, start, stop

    def _tour(self) -> tuple[list[int], list[int], list[int]]:
        """(leaves, places, depths): suffixes in order, their places in the tour, and the
        depth of every stop.  An inner node is a stop between its children."""
        children, start, stop, size = self.children, self.start, self.stop, len(self.text)
        leaves, places, depths = [], [], []
        waiting = [(0, 0)]
        while waiting:
            node, depth = waiting.pop()
            if node < 0:
                depths.append(depth)
                continue
            depth += stop[node] - start[node]
            inner = children[node]
            if inner is None:
                leaves.append(size - depth)
                places.append(len(depths))
                depths.append(depth)
                continue
            for symbol in sorted(inner, reverse=True):
                waiting.append((inner[symbol], depth))
                waiting.append((-1, depth))
            waiting.pop()
        return leaves, places, depths

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at two different places have in common."""
        a, b = self.place[a], self.place[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            of = level == k
            found[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] + 1 - 2**k])
        return found

    def lyndon_stops(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the longest Lyndon word at each place ends, in both orders of the symbols.

        That is at the next smaller suffix, and with the order reversed at the next greater
        one.  It is 0 where there is none: the word would reach past the end of the text.
        """
        rank = np.empty(len(self.order), dtype=np.int64)
        rank[self.order] = np.arange(len(self.order))
        both = []
        for ranks in (rank.tolist(), (-rank).tolist()):
            stops, open_places = [0] * len(ranks), []
            for place, own in enumerate(ranks):
                while open_places and ranks[open_places[-1]] > own:
                    stops[open_places.pop()] = place
                open_places.append(place)
            both.append(np.array(stops[:-1], dtype=np.int64))
        return both[0], both[1]


def runs_in(symbols: list[int], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> set[Run]:
    """All runs of at least so many words and periods (two or more) in a list of symbols above 0."""
    size = len(symbols)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found: set[Run] = set()
    for stops in forward.lyndon_stops():
        places = np.flatnonzero(stops)
        stops = stops[places]
        period = stops - places
        start = places - backward.common(size - places, size - stops)
        length = stops + forward.common(places, stops) - start
        enough = (length >= least_words) & (length >= least_periods * period)
        found.update(zip(start[enough].tolist(), length[enough].tolist(), period[enough].tolist()))
    return found


def repeating_stretches(words: list[str]) -> list[tuple[int, int]]:
    """(start, stop) of the stretches covered by eight-word sequences that occur twice."""
    if len(words) < LEAST_WORDS:
        return []
    keys = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    for doubling in range(SEED_DOUBLINGS):
        step = 2**doubling
        keys = (keys[:-step] ^ keys[:-step] >> np.uint64(29)) * MIX + keys[step:]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return []
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    covered[repeated] += 1
    covered[repeated + 2**SEED_DOUBLINGS] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= LEAST_WORDS]


def runs_of(words: list[str]) -> list[Run]:
    """All runs of at least 24 words and three periods, by start and period."""
    runs = []
    for start, stop in repeating_stretches(words):
        codes: dict[str, int] = {}
        symbols = [codes.setdefault(word, len(codes) + 1) for word in words[start:stop]]
        runs += [(start + at, length, period) for at, length, period in runs_in(symbols)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], runs: list[Run]) -> list[str]:
    """The words without those that lie in a run after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def collapse_documents(docs: DataFrame, text: str = "text", runs: str = "runs", output: str = "collapsed") -> DataFrame:
    """Add ``runs`` and ``output``, the words that stay, joined by single spaces.

    Words end at ASCII white space.  A null or empty text has no runs and an empty
    output.  Existing columns of these names are replaced.  A task holds one text's
    trees at a time, in proportion to its repeating stretches.
    """

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def collapsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, kept = [], []
            for value in texts:
                words = WORD.findall(value.as_py() or "")
                found.append(runs_of(words))
                kept.append(" ".join(collapse(words, found[-1])))
            flat = np.array([run for own in found for run in own], dtype=np.int64).reshape(-1, 3)
            offsets = np.concatenate([[0], np.cumsum([len(own) for own in found])]).astype(np.int32)
            items = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, items), pa.array(kept, pa.string())], names=["runs", "collapsed"]
            )

    # Read twice below; marked so that the texts are searched once.
    both = docs.withColumn("_both_" + output, collapsed.asNondeterministic()(F.col(text)))
    both = both.withColumns({runs: F.col("_both_" + output)["runs"], output: F.col("_both_" + output)["collapsed"]})
    return both.drop("_both_" + output)


def _stronger_first(a: Column, b: Column) -> Column:
    """Order of runs by length over period, the earlier and shorter-period one first among equals."""
    left, right = a["length"] * b["period"], b["length"] * a["period"]
    earlier = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
    return F.when(left > right, -1).when(left < right, 1).when(earlier, -1).otherwise(1)


def document_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_documents(docs.select(key, "text"))
    line = lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])
    top = F.get(F.array_sort("runs", _stronger_first), F.lit(0))
    return found.withColumn("top", top).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        F.col("top.length").alias("length"),
        F.col("top.period").alias("period"),
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
