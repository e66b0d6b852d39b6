"""Benchmark leaks in documents, found by greedy string tiling.

A tile is a run of words that a document and a benchmark item share, and that
no other tile overlaps in either text. The longest common run is marked first,
then the longest among what is left, so passages in another order still cover
the item. Runs are found by Karp-Rabin hashes of a few words: a document and
an item are compared only if such a seed occurs in both. Matching seeds in a
row are one run; only where runs begin and end is listed, so that texts that
repeat a phrase for very long don't list every match.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.words import bare, hashes, rolling, split_words, text_slices

SLICE_BYTES = 8 << 20
BENCHMARK_BYTES = 16 << 20
SIEVE_BITS = 22
LEAKS = "doc_id long, item_id long, coverage double, tiles int, item_words int"


class Edges(NamedTuple):
    """The places of seeds in items, ordered by the seed and the word on one side of it."""

    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray


class Seeds(NamedTuple):
    """The seeds of a block of benchmark items, and where each stands."""

    sieve: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    before: Edges
    after: Edges
    ids: pa.Array
    sizes: np.ndarray


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, without case and punctuation, and where each text's words begin."""
    words = split_words(texts)
    own = hashes(bare(words.distinct))[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    return own, words.bounds


def whole_runs(bounds: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether a run of ``size`` words from it stays in its text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + size <= ends


def side_keys(
    own: np.ndarray, bounds: np.ndarray, at: np.ndarray, step: int, numbers: np.ndarray, words: np.ndarray, none: int
) -> np.ndarray:
    """A number for each seed and the word ``step`` words from where it begins.

    ``numbers`` tells the seeds apart. ``none`` stands for a word beyond the text or not among the sorted ``words``.
    """
    text = np.searchsorted(bounds, at, "right") - 1
    beside = at + step
    inside = (beside >= bounds[text]) & (beside < bounds[text + 1])
    found = own[np.where(inside, beside, at)]
    rank = np.minimum(np.searchsorted(words, found), len(words) - 1)
    return numbers * (len(words) + 2) + np.where(inside & (words[rank] == found), rank + 1, none)


def seeds_of(items: list[tuple[int, str]], size: int) -> Seeds:
    own, bounds = word_hashes(pa.array([text for _, text in items], pa.string()))
    use = np.flatnonzero(whole_runs(bounds, size))
    runs, numbers = np.unique(rolling(own, size)[use], return_inverse=True)
    item = np.searchsorted(bounds, use, "right") - 1
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[runs >> np.uint64(64 - SIEVE_BITS)] = True
    words, sides = np.unique(own), []
    for step in (-1, size):
        keys = side_keys(own, bounds, use, step, numbers, words, 0)
        order = np.argsort(keys, kind="stable")
        sides.append(Edges(keys[order], item[order], (use - bounds[item])[order]))
    return Seeds(sieve, runs, words, *sides, pa.array([i for i, _ in items], pa.int64()), np.diff(bounds))


def run_edges(edges: Edges, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the seeds ``keys`` match which of ``edges`` with another word beside them, so that a run ends there."""
    first, last = (np.searchsorted(edges.keys, (keys // width + k) * width) for k in (0, 1))
    low, high = (np.searchsorted(edges.keys, keys, side) for side in ("left", "right"))
    count = low - first + last - high
    seed = np.repeat(np.arange(len(keys)), count)
    step = np.arange(len(seed)) - np.repeat(np.cumsum(count) - count, count)
    return seed, first[seed] + step + np.where(step >= (low - first)[seed], (high - low)[seed], 0)


def shared_runs(
    own: np.ndarray, bounds: np.ndarray, known: Seeds, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, item, place among all words, place in the item and length of every longest common run, by text and item."""
    runs = rolling(own, size)
    at = np.flatnonzero(known.sieve[runs >> np.uint64(64 - SIEVE_BITS)] & whole_runs(bounds, size))
    numbers = np.searchsorted(known.hashes, runs[at])
    numbers[numbers == len(known.hashes)] = 0
    same = known.hashes[numbers] == runs[at] if len(at) else np.zeros(0, bool)
    at, numbers = at[same], numbers[same]
    found = []
    for edges, step in ((known.before, -1), (known.after, size)) if len(at) else ():
        keys = side_keys(own, bounds, at, step, numbers, known.words, len(known.words) + 1)
        seed, match = run_edges(edges, keys, len(known.words) + 2)
        place, item, item_place = at[seed], edges.items[match], edges.places[match]
        text = np.searchsorted(bounds, place, "right") - 1
        # Runs on one slant don't overlap, so their beginnings and ends come in the same order.
        order = np.lexsort((place, place - item_place, item, text))
        found.append([column[order] for column in (text, item, place, item_place)])
    if not found:
        return (np.zeros(0, np.int64),) * 5
    begins, ends = found
    return *begins, ends[2] - begins[2] + size


def covered(places: np.ndarray, lengths: np.ndarray) -> int:
    """How many words lie in at least one of the runs."""
    order = np.argsort(places, kind="stable")
    begins, ends = places[order], np.maximum.accumulate((places + lengths)[order])
    return int((ends - np.maximum(begins, np.concatenate(([0], ends[:-1])))).clip(0).sum())


def tiled(doc_places: np.ndarray, item_places: np.ndarray, lengths: np.ndarray, size: int) -> list[int]:
    """The lengths of the tiles, longest first, given the common runs of ``size`` words or more."""
    doc_places = doc_places - doc_places.min()
    in_doc, in_item = (np.zeros((places + lengths).max(), bool) for places in (doc_places, item_places))
    open_runs = list(zip((-lengths).tolist(), doc_places.tolist(), item_places.tolist()))
    heapq.heapify(open_runs)
    tiles, room = [], min(len(in_doc), len(in_item))
    while open_runs and room >= size:
        length, doc, item = heapq.heappop(open_runs)
        free = ~(in_doc[doc : doc - length] | in_item[item : item - length])
        if free.all():
            tiles.append(-length)
            in_doc[doc : doc - length] = in_item[item : item - length] = True
            room += length
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], free, [False]))))
        for start, stop in edges.reshape(-1, 2).tolist():
            if stop - start >= size:
                heapq.heappush(open_runs, (start - stop, doc + start, item + start))
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, coverage: float = 0.8) -> DataFrame:
    """``doc_id, item_id, coverage, tiles, item_words`` for every leak of ``benchmark (item_id, text)``.

    A leak is a document whose tiles of ``size`` or more words hold at least
    the share ``coverage`` of the item's words. Case and the punctuation
    around words don't count. Null texts and items of fewer than ``size`` words
    match nothing; items or documents that repeat, or have no id, are reported each. The
    benchmark goes to the tasks in blocks of bounded size, one pass each.
    """
    found = None
    for items in item_blocks(benchmark):
        leaks = leaks_of_block(docs, seeds_of(items, size), size, coverage)
        found = leaks if found is None else found.union(leaks)
    return found if found is not None else docs.sparkSession.createDataFrame([], LEAKS)


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of about ``BENCHMARK_BYTES`` of text."""
    held, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        held.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BENCHMARK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def leaks_of_block(docs: DataFrame, seeds: Seeds, size: int, coverage: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows in text_slices(batches, SLICE_BYTES):
            own, bounds = word_hashes(rows.column("text"))
            doc, items, places, item_places, lengths = shared_runs(own, bounds, known, size)
            cuts = np.flatnonzero(np.diff(doc) | np.diff(items)) + 1
            held = {"doc": [], "item": [], "coverage": [], "tiles": []}
            for start, stop in zip([0, *cuts], [*cuts, len(doc)]) if len(doc) else ():
                item, part = items[start], slice(start, stop)
                if covered(item_places[part], lengths[part]) < coverage * known.sizes[item]:
                    continue
                tiles = tiled(places[part], item_places[part], lengths[part], size)
                if sum(tiles) >= coverage * known.sizes[item]:
                    held["doc"].append(int(doc[start]))
                    held["item"].append(int(item))
                    held["coverage"].append(sum(tiles) / known.sizes[item])
                    held["tiles"].append(len(tiles))
            items = np.array(held["item"], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": rows.column("doc_id").take(pa.array(held["doc"], pa.int64())),
                    "item_id": known.ids.take(pa.array(items)),
                    "coverage": np.array(held["coverage"], float),
                    "tiles": np.array(held["tiles"], np.int32),
                    "item_words": known.sizes[items].astype(np.int32),
                }
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(leaks, LEAKS)
