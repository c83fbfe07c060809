"""Removal of passages that an earlier document already has, by suffix sorting.

A byte goes if it lies in a string of ``LEAST_BYTES`` bytes that also starts in a
document with a smaller key.  Strings are found on a Burrows-Wheeler transform: from the
empty string on, intervals of suffixes that begin alike are extended backwards by one
symbol, all strings of a length before the longer ones.  That gives the common prefixes
of neighbouring suffixes by increasing length, and ends at the least length: suffixes
not told apart by then share a passage.

One transform over all texts would not fit a machine, so texts are dealt to tasks by
their own content.  Of the short sequences in a string, the one with the least hash is
its anchor; equal strings have equal anchors, wherever they stand.

1. Anchors that occur once cannot lie in a repeated string.  They are most, and go first.
2. Every other anchor is cut out with all strings around it, and the pieces with the same
   anchor meet in one task, which sorts their suffixes.
3. What was found repeated is taken out of the texts.

Popular content stays small: pieces that are equal within a batch are settled there, and
only the one of the smallest key goes on.  Around an anchor that many documents have,
every string is a piece of its own, dealt by its whole content.  A bounded sample tells
which anchors those are; it decides how the work is dealt, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from rxaudit.llm.batches import chunks, flat_bytes
from rxaudit.sources.storage import saved

LEAST_BYTES = 50
ANCHOR_BYTES = 16
ANCHORS = LEAST_BYTES - ANCHOR_BYTES + 1  # sequences in a string, of which one is its anchor
SAMPLE_ROWS = 20_000   # documents in which popular anchors are looked for
POPULAR = 0.02         # share of them that makes an anchor popular; one task compares what fewer have
LEAST_POPULAR = 50     # documents that have a popular anchor at least
SLICE_BYTES = 2_000_000
PIECES_AT_ONCE = 2_000  # few enough for a processor's cache
WINDOW_STEP = 9        # bytes between the windows that tell which pieces have to be compared
SEPARATOR = 0xFF       # no byte of UTF-8
NO_KEY = (1 << 63) - 1  # rows without a key come after all others
UNKNOWN, REPEATED, OPEN = 0, 1, 2
RANGES = ArrayType(StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())]))

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))  # odd multipliers


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; nothing is copied."""
    return np.ndarray(max(0, len(data) - 7), dtype=np.uint64, buffer=data, strides=(1,))


def _hash(parts: Iterator[np.ndarray]) -> np.ndarray:
    """One number above 0 for each row of the parts."""
    mixed = next(parts) * MIX[0]
    for part in parts:
        mixed ^= mixed >> np.uint64(29)
        mixed += part
        mixed *= MIX[1]
    return mixed ^ mixed >> np.uint64(32) | np.uint64(1)


def _hash_at(data: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes from each place on."""
    words = _words(data)
    return _hash(words[places + min(i, size - 8)] for i in range(0, size, 8))


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the anchors of all strings in texts laid end to end.

    Every string of ``LEAST_BYTES`` bytes that lies in one text holds an anchor, and equal
    strings hold anchors with the same hash.
    """
    places, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for low in range(0, max(0, len(data) - LEAST_BYTES + 1), SLICE_BYTES):
        part = data[low : low + SLICE_BYTES + LEAST_BYTES - 1]
        words = _words(part)
        own = _hash(iter((words[:-8], words[8:])))
        least = _sliding(own, ANCHORS, np.minimum)
        inside = stops[(stops > low) & (stops < low + len(part))] - low
        across = (inside[:, None] - np.arange(1, LEAST_BYTES)).ravel()
        least[across[(across >= 0) & (across < len(least))]] = 0
        edge = np.zeros(ANCHORS - 1, dtype=np.uint64)
        found = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), ANCHORS, np.maximum) == own)
        places.append(found + low)
        hashes.append(own[found])
    place, value = np.concatenate(places), np.concatenate(hashes)
    # In a text like "-----" every place ties.  Of close ties, one in each half window is enough.
    text = np.searchsorted(stops, place, side="right")
    near = ANCHORS // 2
    tied = (value[1:] == value[:-1]) & (text[1:] == text[:-1]) & (place[1:] - place[:-1] <= near)
    first, last = np.append(True, ~tied)[: len(place)], np.append(~tied, True)[: len(place)]
    run = np.maximum.accumulate(np.where(first, np.arange(len(place)), 0))
    slot = (place - place[run]) // near
    kept = (first | last | (np.diff(slot, prepend=-1) != 0)) & (np.diff(place, prepend=-1) != 0)
    return place[kept], value[kept]


def _sorted_places(values: np.ndarray, bits: int) -> np.ndarray:
    """The places of the values in their order; ``bits`` is the size of a value."""
    own = len(values).bit_length()
    if bits + own > 64:
        return np.argsort(values, kind="stable")
    # Sorting numbers that carry their place is several times faster than sorting places.
    packed = values << np.uint64(own) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << own) - 1)).astype(np.int64)


def rotation_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of a ring of bytes, ordered by at least ``depth`` bytes from each on."""
    size, done = len(data), 5
    ring = np.resize(data, size + done - 1).astype(np.uint64)
    values = np.zeros(size, dtype=np.uint64)
    for i in range(done):
        values = values << np.uint64(8) | ring[i : i + size]
    bits, width = 8 * done, size.bit_length()
    while True:
        order = _sorted_places(values, bits)
        ranks = np.zeros(size, dtype=np.uint64)
        ranks[order[1:]] = np.cumsum(values[order[1:]] != values[order[:-1]])
        if done >= depth:
            return order
        values, bits, done = ranks << np.uint64(width) | np.roll(ranks, -done), 2 * width, 2 * done


def common_prefixes(transform: np.ndarray, least: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it, ``least`` standing for as much or more.

    ``transform`` is the Burrows-Wheeler transform.  Each round extends all strings of one
    length backwards.  A string is only extended if it set a new border, so that every
    border is set once, at the length of the common prefix there.
    """
    size = len(transform)
    by_symbol = np.argsort(transform, kind="stable")
    extended = np.empty(size, dtype=np.int64)  # where the suffix with one more symbol in front stands
    extended[by_symbol] = np.arange(size)
    same = transform[by_symbol[1:]] == transform[by_symbol[:-1]]
    after, before = np.full(size, size), np.full(size, -1)  # next and last place with the same symbol
    after[by_symbol[:-1][same]] = by_symbol[1:][same]
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    prefixes = np.full(size + 1, least, dtype=np.int32)
    low, high = np.array([0]), np.array([size])
    for length in range(least):
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        places = np.arange(len(owner)) + (low - (np.cumsum(sizes) - sizes))[owner]
        # An interval's first and last place with a symbol become the ends of the extended one.
        low = np.sort(extended[places[before[places] < low[owner]]])
        high = np.sort(extended[places[after[places] >= high[owner]]]) + 1
        new = prefixes[high] == least
        low, high = low[new], high[new]
        prefixes[high] = length
        if not len(low):
            break
    prefixes[0] = 0
    return prefixes[:size]


def least_owners(pieces: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, least): for each place in the joined pieces, the least owner of a piece that
    has the same ``LEAST_BYTES`` bytes; where no whole string starts, the piece's own owner."""
    data = np.frombuffer(bytes([SEPARATOR]).join([*pieces, b""]), dtype=np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.cumsum(sizes) - sizes
    order = rotation_order(data, LEAST_BYTES)
    borders = np.flatnonzero(common_prefixes(data[order - 1], LEAST_BYTES) < LEAST_BYTES)
    own = np.repeat(owners, sizes)
    left = np.arange(len(data)) - np.repeat(starts, sizes)
    whole = left <= np.repeat(sizes - 1 - LEAST_BYTES, sizes)
    shared = np.minimum.reduceat(np.where(whole, own, NO_KEY)[order], borders)
    least = np.empty(len(data), dtype=np.int64)
    least[order] = np.repeat(shared, np.diff(borders, append=len(data)))
    return starts, np.where(whole, least, own)


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, n): in how many texts of a chunk of (row, text) an anchor occurs."""
    for batch in batches:
        for part in chunks(batch, 1, SLICE_BYTES):
            data, stops = flat_bytes(part.column(1))
            place, value = anchors(data, stops)
            text = np.searchsorted(stops, place, side="right")
            once = np.unique(np.stack([value.view(np.int64), text]), axis=1)[0]
            found, n = np.unique(once, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["anchor", "n"])


def popular_anchors(texts: DataFrame) -> np.ndarray:
    """Sorted hashes of the anchors that over ``POPULAR`` of a sample's texts have.

    About ``SAMPLE_ROWS`` texts are looked at, so the result is bounded.
    """
    n = texts.count()
    sample = texts.sample(min(1.0, SAMPLE_ROWS / max(1, n)), seed=1).select("row", "text")
    found = sample.mapInArrow(_anchor_counts, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    least = max(LEAST_POPULAR, int(POPULAR * min(n, SAMPLE_ROWS)))
    return np.sort(np.array([r["anchor"] for r in found.filter(F.col("n") > least).collect()], dtype=np.int64))


def _around(place: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of the piece with all strings around each anchor, in a text from ``begin`` to ``end``."""
    return np.maximum(begin, place + ANCHOR_BYTES - LEAST_BYTES), np.minimum(end, place + LEAST_BYTES)


def anchor_groups(texts: DataFrame, popular: np.ndarray) -> DataFrame:
    """(row, place, open): the anchors of (row, doc, text) that may lie in a repeated string.

    If all pieces with one anchor are equal, they are repeated as a whole in every document
    but the first; those anchors are not ``open``.  Nor are pieces that equal one of an
    earlier document of the same chunk, which is why a popular text sends few rows.  All
    others are open: their pieces have to be compared.
    """
    common = texts.sparkSession.sparkContext.broadcast(popular)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 2, SLICE_BYTES):
                data, stops = flat_bytes(part.column(2))
                begins = np.append(0, stops)[:-1]
                place, value = anchors(data, stops)
                text = np.searchsorted(stops, place, side="right")
                start, stop = _around(place, begins[text], stops[text])
                words, size = _words(data), stop - start
                loads = (words[start + np.minimum(i, size - 8)] for i in range(0, 2 * LEAST_BYTES - ANCHOR_BYTES, 8))
                digest = _hash(chain(loads, [value, (size << 8 | place - start).astype(np.uint64)]))
                doc, row = part.column(1).to_numpy()[text], part.column(0).to_numpy()[text]
                order = np.lexsort((doc, digest))
                first = np.append(True, digest[order[1:]] != digest[order[:-1]])[: len(order)]
                least = np.empty(len(order), dtype=np.int64)
                least[order] = doc[order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]]
                repeated = doc > least
                open_ = ~repeated & np.isin(value.view(np.int64), common.value)
                state = np.where(repeated, REPEATED, np.where(open_, OPEN, UNKNOWN))
                # What is known already is spread over all tasks.
                dealt = np.where(state == UNKNOWN, value.view(np.int64), row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(dealt), pa.array(row), pa.array(doc), pa.array(digest.view(np.int64)),
                        pa.array((place - begins[text]).astype(np.int32)), pa.array(state.astype(np.int8)),
                    ],
                    names=["anchor", "row", "doc", "digest", "place", "state"],
                )

    rows = texts.select("row", "doc", "text").mapInArrow(
        found, "anchor long, row long, doc long, digest long, place int, state byte"
    )
    group = Window.partitionBy("anchor", "state")
    equal = F.min("digest").over(group) == F.max("digest").over(group)
    compared = rows.select(
        "row", "place", "state", equal.alias("equal"), (F.col("doc") > F.min("doc").over(group)).alias("later")
    )
    known = F.col("state") != UNKNOWN
    return compared.filter(known | ~F.col("equal") | F.col("later")).select(
        "row", "place", F.when(known, F.col("state") == OPEN).otherwise(~F.col("equal")).alias("open")
    )


PIECE = "anchor long, row long, doc long, start int, stop int, piece binary"


def _piece_batch(anchor, row, doc, start, stop, pieces) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchor.view(np.int64)), pa.array(row), pa.array(doc),
            pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pieces,
        ],
        names=["anchor", "row", "doc", "start", "stop", "piece"],
    )


def _cut_out(data: bytes, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    return pa.array([data[a:b] for a, b in zip(start.tolist(), stop.tolist())], pa.binary())


def _earlier_has(pieces: pa.Array, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, least, distinct): the distinct pieces, each one's code and its least document."""
    encoded = pieces.dictionary_encode()
    codes = encoded.indices.to_numpy()
    least = np.full(len(encoded.dictionary), NO_KEY)
    np.minimum.at(least, codes, doc)
    return codes, least, encoded.dictionary


def cut_pieces(texts: DataFrame, popular: np.ndarray) -> DataFrame:
    """The pieces around the open anchors of (row, doc, text, places).

    A piece that a smaller document of the same chunk has too is repeated as a whole: it
    comes without its bytes.
    """
    common = texts.sparkSession.sparkContext.broadcast(popular)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, 2, SLICE_BYTES):
                data, stops = flat_bytes(part.column(2))
                raw, begins = data.tobytes(), np.append(0, stops)[:-1]
                row, doc = part.column(0).to_numpy(), part.column(1).to_numpy()
                text = np.repeat(np.arange(len(part)), part.column(3).value_lengths().to_numpy())
                place = np.unique(part.column(3).flatten().to_numpy() + begins[text])
                text = np.searchsorted(stops, place, side="right")
                value = _hash_at(data, place, ANCHOR_BYTES)
                start, stop = _around(place, begins[text], stops[text])
                for finer in (False, True):
                    pieces = _cut_out(raw, start, stop)
                    codes, least, _ = _earlier_has(pieces, doc[text])
                    settled = doc[text] > least[codes]
                    crowded = ~settled & np.isin(value.view(np.int64), common.value) & (not finer)
                    known = pa.array(~settled).filter(pa.array(~crowded))
                    sent = np.flatnonzero(~crowded)
                    yield _piece_batch(
                        np.where(settled, row[text].view(np.uint64), value)[sent], row[text][sent], doc[text][sent],
                        (start - begins[text])[sent], (stop - begins[text])[sent],
                        pa.compute.if_else(known, pieces.take(pa.array(sent)), pa.scalar(None, pa.binary())),
                    )
                    if not crowded.any():
                        break
                    # Every string around a popular anchor, each under a hash of its own.
                    counts = (stop - start)[crowded] - LEAST_BYTES + 1
                    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    start = np.unique(np.repeat(start[crowded], counts) + within)
                    stop = start + LEAST_BYTES
                    text = np.searchsorted(stops, start, side="right")
                    value = _hash_at(data, start, LEAST_BYTES)

    return texts.select("row", "doc", "text", "places").mapInArrow(cut, PIECE)


def may_share(pieces: list[bytes], anchor: np.ndarray) -> np.ndarray:
    """False for pieces that cannot share a whole string with another piece of their anchor.

    A shared string holds the anchor, and so one of a few shorter windows at fixed distances
    from it.  Pieces are ruled out if none of their windows stands in another piece.
    """
    data = np.frombuffer(b"".join([*pieces, bytes(LEAST_BYTES)]), dtype=np.uint8)
    stops = np.cumsum([len(p) for p in pieces])
    words, sizes = _words(data), np.diff(stops, prepend=0)
    own = _hash(iter((words[:-8], words[8:])))[: stops[-1]]
    place = np.flatnonzero(own == np.repeat(anchor.view(np.uint64), sizes))
    piece = np.searchsorted(stops, place, side="right")
    # Where an anchor occurs again, or is none of this length, nothing is ruled out.
    able = np.bincount(piece, minlength=len(pieces)) != 1
    size = LEAST_BYTES + 1 - WINDOW_STEP
    for before in range(0, ANCHORS, WINDOW_STEP):
        start = place - before
        whole = (start >= (stops - sizes)[piece]) & (start + size <= stops[piece])
        _, window, n = np.unique(_hash_at(data, start[whole], size), return_inverse=True, return_counts=True)
        able[piece[whole][n[window] > 1]] = True
    return able


def _repeats_in(part: pa.Table) -> pa.RecordBatch:
    """(row, start, stop) of what smaller documents have too, in whole groups of one anchor."""
    anchor, row, doc, start, stop = (part.column(i).to_numpy() for i in range(5))
    pieces = part.column(5).combine_chunks()
    open_ = np.flatnonzero(pieces.is_valid().to_numpy(zero_copy_only=False))
    settled = np.ones(len(part), dtype=bool)
    codes, least, distinct = _earlier_has(pieces.take(pa.array(open_)), doc[open_])
    settled[open_] = doc[open_] > least[codes]
    rows, starts, stops = [row[settled]], [start[settled]], [stop[settled]]
    # A piece that is alone with its anchor has nothing to share.
    anchor_of = np.zeros(len(distinct), dtype=np.int64)
    anchor_of[codes] = anchor[open_]
    _, group, size = np.unique(anchor_of, return_inverse=True, return_counts=True)
    partnered = np.flatnonzero(size[group] > 1)
    if len(partnered):
        able = may_share(distinct.take(pa.array(partnered)).to_pylist(), anchor_of[partnered])
        partnered = partnered[able]
    if len(partnered):
        owners = least[partnered]
        begins, found = least_owners(distinct.take(pa.array(partnered)).to_pylist(), owners)
        piece = np.searchsorted(begins, np.arange(len(found)), side="right") - 1
        shared = found < owners[piece]
        # Runs of strings that others have, within one piece.
        edge = np.flatnonzero(np.diff(np.concatenate([[False], shared, [False]])))
        low, high = edge[::2], edge[1::2]
        piece = piece[low]
        # The rows that hold each of these pieces in its least document.
        holders = open_[~settled[open_]]
        held = np.full(len(distinct), -1)
        held[partnered] = np.arange(len(partnered))
        of = held[codes[~settled[open_]]]
        holders, of = holders[of >= 0], of[of >= 0]
        order = np.argsort(of, kind="stable")
        holders, of = holders[order], of[order]
        left, right = np.searchsorted(of, piece), np.searchsorted(of, piece, side="right")
        n = right - left
        run = np.repeat(np.arange(len(piece)), n)
        holder = holders[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + left[run]]
        rows.append(row[holder])
        starts.append(start[holder] + low[run] - begins[piece[run]])
        stops.append(start[holder] + high[run] - 1 - begins[piece[run]] + LEAST_BYTES)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(rows)), pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(stops).astype(np.int32))],
        names=["row", "start", "stop"],
    )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work on sorted pieces, one batch at a time and never less than all of one anchor."""
    waiting: list[pa.RecordBatch] = []
    for batch in (whole.slice(i, PIECES_AT_ONCE) for whole in batches for i in range(0, len(whole), PIECES_AT_ONCE)):
        values = batch.column(0).to_numpy()
        change = np.flatnonzero(values[1:] != values[:-1])
        if waiting and waiting[-1].column(0)[-1].as_py() != values[0]:
            change = np.append(-1, change)
        if not len(change):
            waiting.append(batch)
            continue
        cut = int(change[-1]) + 1
        done = pa.Table.from_batches([*waiting, batch.slice(0, cut)])
        waiting = [batch.slice(cut)]
        if len(done):
            yield _repeats_in(done)
    if waiting:
        yield _repeats_in(pa.Table.from_batches(waiting))


@F.arrow_udf(RANGES)
def merged_ranges(lists: pa.Array) -> pa.Array:
    """Each list's ranges in order, with touching ones joined."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    owner = np.repeat(np.arange(len(lists), dtype=np.int64) << 32, sizes)
    # Lists lie far apart on one line, so that all are merged at once.
    start, stop = (np.sort(owner + flat.field(i).to_numpy()) for i in range(2))
    # Sorted apart, a gap is where as many ranges have stopped as started.
    gap = start[1:] > stop[:-1]
    start, stop = start[np.append(True, gap)[: len(start)]], stop[np.append(gap, True)[: len(stop)]]
    offsets = np.searchsorted(start, np.arange(len(lists) + 1, dtype=np.int64) << 32).astype(np.int32)
    places = [pa.array((side & 0xFFFFFFFF).astype(np.int32)) for side in (start, stop)]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(places, names=["start", "stop"]))


@F.arrow_udf(BinaryType())
def without_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The bytes of each text outside its ranges; null where the text is."""
    kept = []
    for value, spans in zip(texts, ranges):
        if value.is_valid:
            data = value.as_py().encode()
            start, stop = (spans.values.field(i).to_pylist() for i in range(2))
            value = b"".join(data[a:b] for a, b in zip([0, *stop], [*start, len(data)]))
        kept.append(value if isinstance(value, bytes) else None)
    return pa.array(kept, pa.binary())


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", repeats: str = "repeats", output: str = "kept"
) -> DataFrame:
    """Add ``repeats``, the byte ranges that a document with a smaller key has too, and
    ``output``, the bytes of the text without them.

    ``key`` is an integer.  Rows without one come after all others; rows with equal keys,
    or without any, take nothing from each other.  A null text counts as empty.  Existing
    columns of the new names are replaced.
    """
    own = docs.drop(repeats, output)
    named = own.select(
        F.struct("*").alias("own"), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"),
        F.col(text).alias("text"), F.xxhash64(key, text).alias("row"),
    )
    popular = popular_anchors(named)
    # Saved, so that its rows are not found twice and a lost executor repeats one step.
    found = saved(anchor_groups(named, popular), "anchors")
    places = found.filter("open").groupBy("row").agg(F.collect_list("place").alias("places"))
    pieces = cut_pieces(named.select("row", "doc", "text").join(places, "row"), popular)
    compared = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, "row long, start int, stop int")
    whole = found.filter("not open").select(
        "row", F.greatest(F.lit(0), F.col("place") + ANCHOR_BYTES - LEAST_BYTES).alias("start"), (F.col("place") + LEAST_BYTES).alias("stop")
    )
    ranges = compared.union(whole).groupBy("row").agg(merged_ranges(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
    ranges = saved(ranges, "repeats")
    joined = named.select("own", "row").join(ranges, "row", "left")
    value = F.col("own")[text]
    # Only texts that lose something go through Python.  The last range may reach past the end.
    kept = without_ranges(F.when(F.col("ranges").isNotNull(), value), F.col("ranges"))
    ends = F.transform("ranges", lambda r: F.struct(r["start"].alias("start"), F.least(r["stop"], F.octet_length(value)).alias("stop")))
    return joined.select(
        "own.*",
        F.coalesce(ends, F.array().cast(RANGES)).alias(repeats),
        F.coalesce(kept, F.coalesce(value, F.lit("")).cast("binary")).alias(output),
    )


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """How much of each document earlier ones have too, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
