"""Schemas of the change log: transport records, envelopes and row images."""

from __future__ import annotations

from pyspark.sql import types as T

# Transport record of a change log, as a Kafka-style source yields it.
RECORD_SCHEMA = T.StructType(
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

_TEXT = T.StringType()

# Origin block of a change event. Every leaf is read as text and cast with a
# strict integer check later, so a value of an unexpected JSON type yields null
# instead of spoiling the rest of the record.
SOURCE_FIELDS = [
    "version", "connector", "name", "ts_ms", "snapshot", "db", "sequence",
    "schema", "table", "txId", "lsn", "xmin",
]
SOURCE_SCHEMA = T.StructType([T.StructField(f, _TEXT) for f in SOURCE_FIELDS])

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(f, _TEXT) for f in ("id", "total_order", "data_collection_order")]
)

# A row image as a map of column name to its JSON scalar as text.
IMAGE_TYPE = T.MapType(T.StringType(), T.StringType())

CORRUPT_COLUMN = "_corrupt"


def envelope_schema(images: bool = True, source: bool = True, transaction: bool = True) -> T.StructType:
    """Parse schema for a change-event envelope ``{schema, payload}``.

    Only the requested parts of the payload are parsed; the schema descriptor is
    skipped by the parser, which keeps decoding cheap for the common case.
    """
    payload = [T.StructField("op", _TEXT), T.StructField("ts_ms", _TEXT)]
    if images:
        payload += [T.StructField("before", IMAGE_TYPE), T.StructField("after", IMAGE_TYPE)]
    if source:
        payload.append(T.StructField("source", SOURCE_SCHEMA))
    if transaction:
        payload.append(T.StructField("transaction", TRANSACTION_SCHEMA))
    return T.StructType(
        [
            T.StructField("payload", T.StructType(payload)),
            T.StructField("_end", _TEXT),
            T.StructField(CORRUPT_COLUMN, _TEXT),
        ]
    )


# Customer row, the table the capture examples revolve around.
CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "email", "phone"]
CUSTOMER_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]
)

STOCK_ROW = T.StructType(
    [
        T.StructField("warehouse_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

# Columns each captured table must fill in every non-null row image.
REQUIRED_COLUMNS = {
    "customers": ["id", "first_name", "last_name", "email"],
    "orders": ["id", "order_date", "purchaser", "quantity", "product_id"],
    "stock": ["warehouse_id", "product_id", "quantity"],
}

# Operation codes of change events: c insert, u update, d delete, r snapshot read.
OPERATIONS = ["c", "u", "d", "r"]
OPERATION_KIND = {"c": "insert", "u": "update", "d": "delete", "r": "snapshot"}

# Event times must fall in years 1970 to 9999: [0, 10000-01-01T00:00Z) in ms.
MAX_EVENT_MS = 253402300800000
