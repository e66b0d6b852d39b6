"""Decoding of sales messages from the sales topic.

A message value is UTF-8 JSON with four fields. Decoding is a single
``from_json`` over the value cast to text, so it runs inside whole-stage
codegen and works the same on a batch table of broker records and on a
streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four fields of a sale message, as the producers declare them.
SALE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# As parsed: fields sent as text keep their JSON type, so that a number is not taken for text or a time.
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.VariantType()),
        T.StructField("product_id", T.VariantType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", T.VariantType()),
    ]
)

SALE_FIELDS = [f.name for f in SALE_SCHEMA.fields]

# Layout of one broker record as a topic reader delivers it.
BROKER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def sale_struct(value: Column | str = "value") -> Column:
    """The decoded sale as one struct column.

    NULL, empty or malformed values give a NULL struct; absent, null or
    mistyped fields (a quantity sent as text, an id or a time sent as a
    number) give NULL fields; extra fields
    are ignored. Text is kept exactly as sent.
    """
    value = F.col(value) if isinstance(value, str) else value

    def text(field: Column) -> Column:
        return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))

    def typed(parsed: Column) -> Column:
        fields = [
            text(parsed["transaction_id"]).alias("transaction_id"),
            text(parsed["product_id"]).alias("product_id"),
            parsed["quantity"].alias("quantity"),
            text(parsed["timestamp"]).try_cast("timestamp").alias("timestamp"),
        ]
        return F.when(parsed.isNotNull(), F.struct(*fields))

    # Binding the parsed struct in a lambda parses each message once.
    return F.transform(F.array(F.from_json(value.cast("string"), PARSED_SCHEMA)), typed)[0]


def decode_sales(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Broker records to typed sale rows (transaction_id, product_id, quantity, timestamp).

    ``keep`` names record columns to carry along before the sale fields
    (for example ``["topic", "partition", "offset"]``); they are renamed
    with a ``broker_`` prefix only when they clash with a sale field.

    The sale fields come out of a generator (``inline`` of a one-element
    array) rather than a projection. Catalyst does not push later filters
    on the fields beneath a generator, so each message is parsed exactly
    once; through a projection the parse would be copied into every pushed
    filter and run twice.
    """
    keep = keep or []
    carried = [
        F.col(c).alias(f"broker_{c}" if c in SALE_FIELDS else c) for c in keep
    ]
    return records.select(*carried, F.inline(F.array(sale_struct("value"))))


def is_complete_sale(prefix: str = "") -> Column:
    """TRUE when every sale field of a decoded row is non-NULL."""
    cond = F.lit(True)
    for name in SALE_FIELDS:
        cond = cond & F.col(prefix + name).isNotNull()
    return cond
