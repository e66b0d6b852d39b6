"""Exact token counts of whole texts, however long, in bounded memory.

A document of ordinary length is cut at white space and each distinct word of
a slice of rows is encoded once. A huge document is encoded in overlapping
chunks with offsets. Two neighbouring chunks are spliced at a boundary that
both agree on and that is stable: a token starts there in both, right after
white space, across which the tokenizer neither normalises nor merges. Where
an overlap holds no such boundary it is widened, up to the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.llm.words import byte_buffer, split_words, text_slices

SLICE_BYTES = 16 << 20
WORDS_AT_ONCE = 20_000
BLANK = frozenset(" \t\n\v\f\r")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def common_boundary(text: str, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last position after white space at which both encodings start a token, if any."""
    for place in np.intersect1d(left, right)[::-1]:
        if text[place - 1] in BLANK:
            return int(place)
    return None


def spliced_count(text: str, token_starts: Callable[[str], np.ndarray], chunk: int, overlap: int) -> int:
    """The number of tokens of ``text``, encoded ``chunk`` characters at a time.

    ``token_starts`` gives the position of each token of a string, in order.
    """
    total, start, shared = 0, 0, overlap
    left = token_starts(text[:chunk])
    while start + chunk < len(text):
        again = start + chunk - shared
        right = token_starts(text[again : again + chunk]) + again
        boundary = common_boundary(text, left, right[right > again])
        if boundary is None and 4 * shared <= chunk:
            shared *= 2
        elif boundary is None:
            kept = left[0] if len(left) else start + chunk
            chunk *= 2
            left = token_starts(text[start : start + chunk]) + start
            left = left[left >= kept]
        else:
            total += int(np.sum(left < boundary))
            left, start, shared = right[right >= boundary], again, overlap
    return total + len(left)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = 65_536,
    overlap: int = 512,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    Counts are those of the tokenizers library on the whole text, without
    begin or end tokens. A null or empty text has 0 bytes and 0 tokens;
    repeated rows are counted each; further columns of ``docs`` are ignored.
    Texts of more than ``chunk`` characters are spliced from chunks.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)

        def token_starts(part: str) -> np.ndarray:
            encoding = tokenizer.encode(part, add_special_tokens=False)
            return np.array([start for start, _ in encoding.offsets], np.int64)

        for rows in text_slices(batches, SLICE_BYTES):
            texts = rows.column("text")
            sizes = np.diff(byte_buffer(texts)[0])
            huge = {int(i) for i in np.flatnonzero(sizes > chunk) if len(texts[int(i)].as_py()) > chunk}
            usual = pa.array(np.isin(np.arange(len(texts)), list(huge)))
            words = split_words(pa.compute.if_else(usual, "", texts), lower=False)
            spelled = words.distinct.cast(pa.string()).to_pylist()
            each = np.zeros(len(spelled) + 1, np.int64)
            for first in range(0, len(spelled), WORDS_AT_ONCE):
                part = spelled[first : first + WORDS_AT_ONCE]
                found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                each[first : first + len(part)] = [len(x) for x in found]
            sums = np.concatenate(([0], np.cumsum(each[words.codes])))
            n_tokens = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
            for i in huge:
                n_tokens[i] = spliced_count(texts[i].as_py(), token_starts, chunk, overlap)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_bytes": sizes, "n_tokens": n_tokens})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")
