"""Schema reconciliation: conform a table to an expected schema, union drifted schemas.

Both are a single projection per input (``cast`` / ``try_cast`` /
typed NULL literals), so they add no stage of their own and stay inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpile.functions.columns import resolve_column


class SchemaConflictError(ValueError):
    """Two schemas disagree on a column in a way no widening resolves."""


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def cast_column(src: Column, name: str, target: T.DataType, strict: bool) -> Column:
    """``src`` as ``target``. A value that cannot be cast fails the job when strict, else is NULL.

    Strictness does not depend on the session's ANSI setting: the value is
    ``try_cast`` and a non-NULL input that comes out NULL raises.
    """
    converted = src.try_cast(target)
    if not strict:
        return converted
    message = F.concat(
        F.lit(f"cannot cast column {name} value '"),
        src.cast("string"),
        F.lit(f"' to {target.simpleString()}"),
    )
    return F.when(src.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(
        converted
    )


def conform_schema(df: DataFrame, expected: T.StructType, strict: bool = True) -> DataFrame:
    """Bring ``df`` to ``expected``: missing columns as typed NULLs, extra ones dropped, the rest cast.

    Output columns are exactly ``expected``'s, in its order. Names match as
    the session resolves them. Top-level columns only.
    """
    out = []
    for field in expected.fields:
        actual = resolve_column(df, field.name)
        if actual is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = _quoted(actual)
        if df.schema[actual].dataType == field.dataType:
            out.append(src.alias(field.name))
        else:
            out.append(cast_column(src, field.name, field.dataType, strict).alias(field.name))
    return df.select(*out)


# Widening order of atomic types for resolving conflicts, narrowest first.
TYPE_LADDER = (
    T.NullType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.StringType,
)

# Decimal digits needed to hold any value of an integral type.
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}

_MAX_DECIMAL_DIGITS = 38


def _rank(t: T.DataType) -> int | None:
    for i, cls in enumerate(TYPE_LADDER):
        if isinstance(t, cls):
            return i
    return None


def _as_decimal(t: T.DataType) -> tuple[int, int]:
    if isinstance(t, T.DecimalType):
        return t.precision, t.scale
    return _INTEGRAL_DIGITS[type(t)], 0


def _decimal_holding(a: T.DataType, b: T.DataType) -> T.DataType:
    (p1, s1), (p2, s2) = _as_decimal(a), _as_decimal(b)
    scale = max(s1, s2)
    precision = max(p1 - s1, p2 - s2) + scale
    if precision > _MAX_DECIMAL_DIGITS:
        return T.StringType()
    return T.DecimalType(precision, scale)


def widen(a: T.DataType, b: T.DataType, column: str = "?") -> T.DataType:
    """The type both ``a`` and ``b`` convert to without loss of magnitude.

    Follows the ladder null < byte < short < int < bigint < float < double <
    decimal < string, with these refinements: int or bigint with float gives
    double; decimals with decimals or integers give a decimal wide enough
    for both (text beyond 38 digits); decimal with float or double gives
    double; date with timestamp gives timestamp; any atomic type with text
    gives text. Anything else raises, naming the column.
    """
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    atomic = (T.AtomicType,)
    if isinstance(a, T.StringType) and isinstance(b, atomic):
        return a
    if isinstance(b, T.StringType) and isinstance(a, atomic):
        return b
    if {type(a), type(b)} <= {T.DateType, T.TimestampType}:
        return T.TimestampType()
    ra, rb = _rank(a), _rank(b)
    if ra is None or rb is None:
        raise SchemaConflictError(
            f"column {column}: cannot reconcile {a.simpleString()} with {b.simpleString()}"
        )
    floats = (T.FloatType, T.DoubleType)
    wide_ints = (T.IntegerType, T.LongType)
    if isinstance(a, T.DecimalType) or isinstance(b, T.DecimalType):
        if isinstance(a, floats) or isinstance(b, floats):
            return T.DoubleType()
        return _decimal_holding(a, b)
    if (isinstance(a, T.FloatType) and isinstance(b, wide_ints)) or (
        isinstance(b, T.FloatType) and isinstance(a, wide_ints)
    ):
        return T.DoubleType()
    return a if ra >= rb else b


def merged_schema(left: T.StructType, right: T.StructType, case_sensitive: bool = False) -> T.StructType:
    """``left``'s fields, then those new in ``right``; conflicting types widened; all nullable."""
    fields: dict[str, T.StructField] = {}
    for f in list(left.fields) + list(right.fields):
        key = f.name if case_sensitive else f.name.lower()
        if key in fields:
            prev = fields[key]
            fields[key] = T.StructField(prev.name, widen(prev.dataType, f.dataType, prev.name), True)
        else:
            fields[key] = T.StructField(f.name, f.dataType, True)
    return T.StructType(list(fields.values()))


def union_evolved(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every row of both tables under their merged schema; columns absent on a side are NULL."""
    sensitive = first.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    schema = merged_schema(first.schema, second.schema, sensitive)
    return conform_schema(first, schema).unionByName(conform_schema(second, schema))
