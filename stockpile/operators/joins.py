"""Inner join of a large table with a dimension table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def broadcast_inner_join(large: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join on the shared columns ``on``.

    Output: the key columns once, then ``large``'s other columns, then
    ``small``'s. NULL keys never match. Spark ships ``small`` to every task
    while its measured size is below the session's broadcast threshold, and
    shuffles both sides beyond it.
    """
    return large.join(small, on=list(on), how="inner")
