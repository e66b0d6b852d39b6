"""Finds stretches of text that repeat with a period, such as lines or phrases written over and over.

A run of period q and length n is a stretch of words in which every word equals
the one q places on, as far as the stretch goes. It counts if it holds its
period twice and has a least length, and if no word beside it extends it.

Every word of a run occurs in it twice or more. A word that occurs once in a
segment therefore belongs to no run there and splits the segment. The parts
have fewer words, so further ones become rare; splitting goes on until nothing
changes. Most text is gone by then. What is left is scanned lag by lag: short
lags over all words, longer ones where a block of words recurs at that lag.
Each step works on all documents of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.words import mixed, split_words, text_slices

SLICE_BYTES = 4 << 20
#: Lags below this are scanned word by word.
SHORT_LAG = 16
COMPARED_AT_ONCE = 1 << 22
SCHEMA = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long,"
    " runs array<struct<start: long, length: long, period: long>>, collapsed binary"
)


def surviving_words(codes: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be part of a run, and the number of the segment that each is in.

    ``texts`` numbers the texts that the words belong to, in ascending order.
    Only what is left of segments that were split is looked at again.
    """
    places, names, settled = np.arange(len(codes)), texts.astype(np.int64), [np.zeros(0, np.int64)]
    values = int(codes.max()) + 1 if len(codes) else 1
    while len(places):
        _, word, often = np.unique(names * values + codes[places], return_inverse=True, return_counts=True)
        rare = often[word] < 2
        first = changes(names)
        split = np.logical_or.reduceat(rare, np.flatnonzero(first))[np.cumsum(first) - 1]
        parts = np.cumsum(first | rare | np.append(False, rare[:-1])) - 1
        large = ~rare & (np.bincount(parts)[parts] >= least)
        settled.append(places[large & ~split])
        places, names = places[large & split], parts[large & split]
    kept = np.sort(np.concatenate(settled))
    # A rare word or the end of a text lies between any two segments.
    return kept, np.cumsum(changes(kept - np.arange(len(kept))) | changes(texts[kept])) - 1


def stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values of at least this length."""
    edges = np.diff(np.concatenate(([0], equal.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long_enough = ends - starts >= least
    return starts[long_enough], ends[long_enough]


def lag_scan(codes: np.ndarray, segments: np.ndarray, least: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in ``codes``, none of which leaves its segment.

    At lag q a run of period q shows as at least q equal pairs in a row. Such
    a row holds a whole block of B words, aligned to multiples of B, for every
    B up to q / 2; so for lags from 2 B to 4 B only aligned blocks are looked
    for, by their hashes, and each find is extended word by word.
    """
    # A separator between segments equals no word and no other separator.
    breaks = np.flatnonzero(np.diff(segments)) + 1
    line = np.insert(codes.astype(np.int64), breaks, -1 - np.arange(len(breaks)))
    found = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(SHORT_LAG, len(line))):
        starts, ends = stretches(line[:-lag] == line[lag:], max(lag, least - lag))
        found.append(np.stack([starts, ends - starts + lag, np.full(len(starts), lag)], 1))
    longest = int(np.bincount(segments).max()) if len(segments) else 0
    block, hashed = 1, mixed(line.astype(np.uint64))
    while 4 * block <= longest:
        if 2 * block >= SHORT_LAG:
            found.append(long_lags(line, hashed, block, np.concatenate(found), least))
        with np.errstate(over="ignore"):
            hashed = mixed(hashed[: len(hashed) - block]) + hashed[block:]
        block *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch found at several lags has the smallest of them as its period.
    runs = runs[changes(runs[:, 0]) | changes(runs[:, 1])]
    runs[:, 0] -= np.searchsorted(breaks + np.arange(len(breaks)), runs[:, 0])
    return runs


def long_lags(line: np.ndarray, hashed: np.ndarray, block: int, known: np.ndarray, least: int) -> np.ndarray:
    """Runs with a period from ``2 * block`` to ``4 * block - 1``; ``hashed`` holds the hash of the block at each place."""
    # Two equal blocks inside a known run of short period are that run again.
    reach = np.zeros(len(line), np.int64)
    short = known[known[:, 2] <= block]
    np.maximum.at(reach, short[:, 0], short[:, 0] + short[:, 1])
    reach = np.maximum.accumulate(reach)
    anchors = np.arange(0, len(hashed) - 2 * block, block)
    anchors = anchors[anchors + 5 * block > reach[anchors]]
    windows = np.lib.stride_tricks.sliding_window_view(np.append(hashed, np.zeros(4 * block, np.uint64)), 2 * block)
    places, lags = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, COMPARED_AT_ONCE // (2 * block))
    for k in range(0, len(anchors), step):
        some = anchors[k : k + step]
        which, lag = np.nonzero(windows[some + 2 * block] == hashed[some][:, None])
        places.append(some[which])
        lags.append(lag + 2 * block)
    places, lags = np.concatenate(places), np.concatenate(lags)
    ends = places + lags + block
    new = (ends <= len(line)) & (ends > reach[places])
    places, lags = places[new], lags[new]
    # Neighbouring blocks that recur at the same lag are part of one stretch.
    order = np.lexsort((places, lags))
    places, lags = places[order], lags[order]
    firsts = np.flatnonzero(changes(lags) | changes(places - block * np.arange(len(places))))
    starts, lags = places[firsts], lags[firsts]
    stops = places[np.append(firsts, len(places))[1:] - 1] + block
    runs = []
    for start, stop, lag in zip(starts.tolist(), stops.tolist(), lags.tolist()):
        start, stop = extended_back(line, start, lag), extended_on(line, stop, lag)
        if stop - start >= max(lag, least - lag):
            runs.append((start, stop - start + lag, lag))
    return np.array(runs, np.int64).reshape(-1, 3)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def extended_back(line: np.ndarray, start: int, lag: int, step: int = 64) -> int:
    """The first place from which all words up to ``start`` recur at this lag."""
    while start:
        low = max(start - step, 0)
        differ = np.flatnonzero(line[low:start] != line[low + lag : start + lag])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return start


def extended_on(line: np.ndarray, stop: int, lag: int, step: int = 64) -> int:
    """The place up to which all words from ``stop`` on recur at this lag."""
    while stop < len(line) - lag:
        high = min(stop + step, len(line) - lag)
        differ = np.flatnonzero(line[stop:high] != line[stop + lag : high + lag])
        if len(differ):
            return stop + int(differ[0])
        stop, step = high, 2 * step
    return stop


def runs_of_texts(codes: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The text that each run is in, and its ``start, length, period``, by text, start and period.

    ``codes[bounds[i]:bounds[i + 1]]`` are the words of text i.
    """
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    kept, segments = surviving_words(codes, texts, least)
    runs = lag_scan(codes[kept], segments, least)
    if len(runs):
        runs[:, 0] = kept[runs[:, 0]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = texts[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    runs[:, 0] -= bounds[owner]
    return owner, runs


def repeated_words(owner: np.ndarray, runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each word lies in a run after the run's first period."""
    depth = np.zeros(bounds[-1] + 1, np.int64)
    starts = bounds[owner] + runs[:, 0]
    np.add.at(depth, starts + runs[:, 2], 1)
    np.add.at(depth, starts + runs[:, 1], -1)
    return np.cumsum(depth)[:-1] > 0


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Periodic runs of every row of ``docs (doc_id, text)``, and its text without the repetitions.

    Words are runs of characters other than ASCII white space, compared as they
    are. ``runs`` lists every run of at least ``least`` words by start and
    period, with starts counted in words from 0. ``start, length, period`` and
    ``exponent_milli`` (1000 times length / period) are those of the longest
    run; of equally long ones the first, then that of the smallest period. They
    are null without a run. ``collapsed`` holds, as UTF-8, the words that no
    run repeats, joined by one space.

    A null or empty text has no runs and an empty ``collapsed``. Rows that
    repeat an id, or have none, are returned each. Other columns are ignored.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, SLICE_BYTES):
            words = split_words(rows.column("text"), lower=False)
            owner, runs = runs_of_texts(words.codes, words.bounds, least)
            yield described(rows.column("doc_id"), words, owner, runs)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(found, SCHEMA)


def described(ids: pa.Array, words, owner: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    """One row for each text, with its runs and what is left of it without them."""
    spans = np.searchsorted(owner, np.arange(len(ids) + 1))
    # By text, the longest first; runs of one text are in order of start and period already.
    order = np.lexsort((-runs[:, 1], owner))
    has = np.diff(spans) > 0
    best = runs[order[spans[:-1][has]]]
    figures = []
    for values in (*best.T, 1000 * best[:, 1] // np.maximum(best[:, 2], 1)):
        column = np.zeros(len(ids), np.int64)
        column[has] = values
        figures.append(pa.array(column, mask=~has))
    fields = [pa.array(np.ascontiguousarray(c)) for c in runs.T]
    listed = pa.ListArray.from_arrays(
        pa.array(spans, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )
    keep = ~repeated_words(owner, runs, words.bounds)
    kept = words.codes[keep]
    bounds = np.concatenate(([0], np.cumsum(keep)))[words.bounds]
    spaced = pa.array([w + b" " for w in words.distinct.to_pylist()], pa.binary())
    sizes = pa.compute.binary_length(spaced).to_numpy()[kept] if len(kept) else kept
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))[bounds]
    data = b"".join(spaced.take(pa.array(kept)).to_pylist())
    texts = [data[a : max(a, b - 1)] for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
    counts = pa.array(np.diff(spans).astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [ids, counts, *figures, listed, pa.array(texts, pa.binary())],
        ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"],
    )

