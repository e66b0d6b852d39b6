"""Vectorised splitting of text columns into words, shared by the corpus operators.

A word is a run of bytes other than space and the controls 0x09-0x0D. All
work is done on the byte buffer of an Arrow column, never word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class Words(NamedTuple):
    """Texts as codes into their distinct words; ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int, name: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that their column ``name`` holds about ``max_bytes``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, _ = byte_buffer(batch.column(name))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on after their task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; a null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8)
    return bounds - bounds[0], np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]


def as_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over ``data`` cut at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of each text, with A-Z lower-cased unless ``lower`` is false."""
    bounds, data = byte_buffer(texts)
    if not len(data):
        return Words(pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    solid = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(solid & (cut[:-1] | np.concatenate(([True], ~solid[:-1]))))
    ends = np.flatnonzero(solid & (cut[1:] | np.concatenate((~solid[1:], [True])))) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    data = data[solid]
    coded = as_array(LOWER[data] if lower else data, offsets).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, bounds))


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def bare(words: pa.Array) -> pa.Array:
    """Words without the ASCII punctuation around them."""
    return pa.compute.ascii_trim(words.cast(pa.string()), PUNCTUATION).cast(pa.binary())


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection on 64-bit values that spreads them evenly; each seed gives another order."""
    with np.errstate(over="ignore"):
        x = values + np.uint64((0x9E3779B97F4A7C15 * (2 * seed + 1)) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def rolling(own: np.ndarray, size: int) -> np.ndarray:
    """The hash of the run of ``size`` words that begins at each word; the last ``size - 1`` runs are cut short."""
    runs = own.copy()
    with np.errstate(over="ignore"):
        for k in range(1, min(size, len(own))):
            runs[:-k] = mixed(runs[:-k]) + own[k:]
    return mixed(runs)


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words is one shingle, its whole sequence; one without words has none.
    """
    own = hashes(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    runs = rolling(own, size)
    for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
        if stop - start >= size:
            yield np.unique(runs[start : stop - size + 1])
        elif stop > start:
            short = own[start:start + 1]
            with np.errstate(over="ignore"):
                for k in range(start + 1, stop):
                    short = mixed(short) + own[k : k + 1]
            yield mixed(short, seed=int(stop - start))
        else:
            yield np.zeros(0, np.uint64)
