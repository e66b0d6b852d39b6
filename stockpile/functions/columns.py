"""Column-name helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def case_sensitive(df: DataFrame) -> bool:
    """Whether the session compares column names case-sensitively."""
    return df.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` that ``name`` refers to, as the session resolves names."""
    fold = not case_sensitive(df)
    for c in df.columns:
        if c == name or (fold and c.lower() == name.lower()):
            return c
    return None
