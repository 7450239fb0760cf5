"""Row-level transformations of change events, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.scalars import json_int


def project_rename(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Keep ``columns`` and name them ``names``, by position."""
    if len(columns) != len(names):
        raise ValueError("columns and names differ in length")
    return df.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])


def filter_operation(df: DataFrame, ops: Sequence[str] = ("c",), column: str = "op") -> DataFrame:
    """Keep events whose operation code is exactly one of ``ops`` (``"C"`` is not ``"c"``)."""
    return df.where(F.col(column).isin(*ops))


def shape_document(df: DataFrame, fields: Mapping[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Reduce each row to a document of ``{name: column}`` fields, plus ``keep`` columns."""
    fields = fields or {"time": "ts_s"}
    return df.select(*keep, *[F.col(src).alias(name) for name, src in fields.items()])


def filter_schemas(df: DataFrame, include: Sequence[str], column: str = "schema_name") -> DataFrame:
    """Keep events whose origin database schema is exactly in ``include``; none if it is empty."""
    return df.where(F.col(column).isin(*include)) if include else df.where(F.lit(False))


def route_topic(df: DataFrame, prefix: str, schema: str = "schema_name", table: str = "table_name",
                name: str = "routed_topic") -> DataFrame:
    """Add the topic an event is routed to: ``<prefix>.<schema>.<table>``, null when either is missing."""
    return df.withColumn(name, F.concat(F.lit(prefix + "."), F.col(schema), F.lit("."), F.col(table)))


def _typed(value, dtype: T.DataType):
    """A JSON scalar given as text, as ``dtype``; null when it does not fit."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return json_int(value).cast(dtype)
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def typed_image(image: str, row: T.StructType) -> F.Column:
    """A row image map (column name -> JSON scalar text) as a struct of ``row``'s types.

    A null image stays null; an absent member, or one that does not fit its
    type, is null.
    """
    fields = [_typed(F.col(image).getItem(f.name), f.dataType).alias(f.name) for f in row.fields]
    return F.when(F.col(image).isNotNull(), F.struct(*fields))


def typed_images(events: DataFrame, row: T.StructType) -> DataFrame:
    """Replace ``before`` and ``after`` maps of decoded events by structs of the row schema."""
    return events.withColumn("before", typed_image("before", row)).withColumn("after", typed_image("after", row))
