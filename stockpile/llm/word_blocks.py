"""Documents as blocks of codes into their distinct words, for work done once per distinct word.

A block holds documents of about ``BLOCK_BYTES`` of text: the distinct words,
each with its position in the block's word list (its slot), and for every
document the slots of its words in order. Words travel through a shuffle
once per block instead of once per occurrence, and each block later takes
back what was found for its slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stockpile.llm.words import Words, text_slices

BLOCK_BYTES = 12 << 20
SCHEMA = "block long, doc_ids array<long>, flags binary, bounds binary, codes binary, words array<binary>, counts array<long>"


def packed(values: np.ndarray) -> bytes:
    """Non-negative integers as compressed bytes, one plane for each byte of the numbers."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 3)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def word_blocks(docs: DataFrame, split: Callable[[pa.Array], Words]) -> DataFrame:
    """Blocks of the rows ``doc_id long, flag boolean, text string``.

    ``counts`` holds how often each word occurs in the block's documents whose
    flag is set. Write the result before use: block numbers follow the tasks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, rows in enumerate(text_slices(gathered(batches), BLOCK_BYTES)):
            words = split(rows.column("text"))
            flags = rows.column("flag").to_numpy(zero_copy_only=False).astype(bool)
            size = len(words.distinct)
            often = np.bincount(words.codes, minlength=size)
            order = np.argsort(-often, kind="stable")
            slot = np.empty(size, np.int64)
            slot[order] = np.arange(size)
            codes = slot[words.codes]
            marked = np.repeat(flags, np.diff(words.bounds))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([first + n]),
                    pa.ListArray.from_arrays([0, rows.num_rows], rows.column("doc_id")),
                    pa.array([flags.tobytes()]),
                    pa.array([words.bounds.astype("<i8").tobytes()]),
                    pa.array([packed(codes)]),
                    pa.ListArray.from_arrays([0, size], words.distinct.take(pa.array(order))),
                    pa.ListArray.from_arrays([0, size], pa.array(np.bincount(codes[marked], minlength=size))),
                ],
                ["block", "doc_ids", "flags", "bounds", "codes", "words", "counts"],
            )

    return docs.mapInArrow(blocks, SCHEMA)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches joined, so that a block is as large as it may be."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield from held if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


class Block:
    """The documents of one row of :func:`word_blocks`."""

    def __init__(self, row: dict):
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.flags = np.frombuffer(row["flags"], bool)
        self.bounds = np.frombuffer(row["bounds"], "<i8")
        self.codes = unpacked(row["codes"])
