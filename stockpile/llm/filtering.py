"""Dropping rows by a decision on their text, without moving them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockpile.llm.words import text_slices

SLICE_BYTES = 8 << 20


def keep_where(docs: DataFrame, decide: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for which ``decide`` is true, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, SLICE_BYTES):
            yield rows.filter(pa.array(decide(rows)))

    return docs.mapInArrow(kept, docs.schema)
