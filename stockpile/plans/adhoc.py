"""Ad-hoc read-only SQL over registered tables, with a row cap.

Statements are checked with Spark's own SQL parser in query-only mode
before anything runs, because ``spark.sql`` executes commands (DROP,
INSERT, CREATE ...) eagerly. This guards against accidents; it is not a
sandbox. The check calls the session's SQL parser on the JVM, so it needs a
classic (not a Spark Connect) session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_LIMIT = 1000


class NotAQueryError(ValueError):
    """The statement is not a read-only query."""


def ensure_query(spark: SparkSession, sql: str) -> None:
    """Raise :class:`NotAQueryError` unless ``sql`` parses as a query."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseQuery(sql)
    except Exception as error:
        raise NotAQueryError(f"only read-only queries are accepted: {error}") from None


def run_sql(spark: SparkSession, sql: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The query's result as a lazy DataFrame, capped at ``limit`` rows when ``limit > 0``."""
    ensure_query(spark, sql)
    df = spark.sql(sql)
    return df.limit(limit) if limit > 0 else df


def query_result(spark: SparkSession, sql: str, limit: int = DEFAULT_LIMIT) -> dict | DataFrame:
    """Columns, rows and row count of a query capped at ``limit`` rows.

    Without a cap (``limit <= 0``) the result stays distributed: the lazy
    DataFrame is returned instead.
    """
    df = run_sql(spark, sql, limit)
    if limit <= 0:
        return df
    rows = df.collect()
    return {"columns": df.columns, "data": [r.asDict() for r in rows], "count": len(rows)}
