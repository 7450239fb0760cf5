"""Encoding change events as keyed JSON envelope records.

The envelope is ``{"schema": <descriptor>, "payload": {...}}``. The descriptor
is a type tree derived from the row schema once, on the driver, and placed in
every record as a literal; the payload is serialised with nulls written out,
as the wire format spells ``"before":null`` rather than omitting it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type names of the descriptor for each Spark type.
DESCRIPTOR_TYPES = {
    T.ByteType: "int8",
    T.ShortType: "int16",
    T.IntegerType: "int32",
    T.LongType: "int64",
    T.FloatType: "float",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
    T.StringType: "string",
    T.BinaryType: "bytes",
}


def _node(dtype: T.DataType, optional: bool, required: Sequence[str] = ()) -> dict:
    """Descriptor of a type; a struct lists its members, optional unless ``required`` names them."""
    if isinstance(dtype, T.StructType):
        members = [_node(f.dataType, f.name not in required) | {"field": f.name} for f in dtype]
        return {"type": "struct", "fields": members, "optional": optional}
    for spark_type, name in DESCRIPTOR_TYPES.items():
        if isinstance(dtype, spark_type):
            return {"type": name, "optional": optional}
    raise TypeError(f"no descriptor type for {dtype.simpleString()}")


def envelope_descriptor(topic: str, payload: T.StructType, required: Sequence[str]) -> str:
    """The JSON descriptor of envelopes on ``topic``, derived from the type of their payload.

    ``required`` names the columns that every row image fills.
    """
    members = []
    for f in payload:
        image = f.name in ("before", "after")
        node = _node(f.dataType, f.name != "op", required if image else ())
        members.append(node | ({"name": f"{topic}.Value"} if image else {}) | {"field": f.name})
    return json.dumps({"type": "struct", "fields": members, "optional": False, "name": f"{topic}.Envelope"}, separators=(",", ":"))


def to_json_with_nulls(col: Column) -> Column:
    """JSON text of a struct with null members written as ``null``."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def envelope_value(descriptor: str, payload: Column) -> Column:
    """``{"schema": descriptor, "payload": payload}`` as JSON text."""
    return F.concat(
        F.lit('{"schema":' + descriptor + ',"payload":'), to_json_with_nulls(payload), F.lit("}")
    )


def image_struct(prefix: str, row: T.StructType, present: Column | None = None) -> Column:
    """A row image struct from ``<prefix><column>`` columns.

    The image is null where ``present`` is false; by default it is present when
    any of its columns is set.
    """
    cols = [F.col(prefix + f.name).cast(f.dataType).alias(f.name) for f in row.fields]
    if present is None:
        flags = [F.col(prefix + f.name).isNotNull() for f in row.fields]
        present = F.greatest(*flags) if len(flags) > 1 else flags[0]
    return F.when(present, F.struct(*cols))


def key_json(columns: Sequence[str]) -> Column:
    """Message key: JSON text of the key columns in order, e.g. ``{"id":5}``."""
    return F.to_json(F.struct(*[F.col(c).alias(c) for c in columns]), {"ignoreNullFields": "false"})
