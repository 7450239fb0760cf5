"""Typed views of change events: row images, origin metadata, routing and field edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import utc_query

from changeflow.functions.encode import envelope_descriptor, envelope_value, image_struct
from changeflow.functions.scalars import json_int
from changeflow.functions.envelope import change_events
from changeflow.operators.transforms import filter_schemas as keep_schemas
from changeflow.operators.transforms import route_topic as routed
from changeflow.plans.common import CUSTOMERS_TOPIC, events, records, unique_events
from changeflow.schemas import CUSTOMER_COLUMNS, CUSTOMER_ROW, OPERATION_KIND, REQUIRED_COLUMNS

_RECORD = ["topic", "partition", "offset"]


def kind_of(op) -> F.Column:
    """Kind of change for an exact operation code; null for anything else (``"C"`` included)."""
    expr = None
    for code, kind in OPERATION_KIND.items():
        expr = (F.when(op == code, kind) if expr is None else expr.when(op == code, kind))
    return expr


def _image_columns(image: str, columns: Sequence[str]) -> list:
    cols = []
    for c in columns:
        value = F.col(image).getItem(c)
        cols.append((json_int(value) if c == "id" else value).alias(f"{image}_{c}"))
    return cols


def customer_row_images(records: DataFrame) -> DataFrame:
    """Typed old and new customer rows of change-event records, with the kind of change."""
    ev = change_events(records, images=True, source=False)
    return ev.select(
        *_RECORD,
        "op",
        kind_of(F.col("op")).alias("kind"),
        json_int(F.col("ts_ms_text")).alias("ts_ms"),
        *_image_columns("before", CUSTOMER_COLUMNS),
        *_image_columns("after", CUSTOMER_COLUMNS),
    )


@utc_query
def parse_row_images(spark: SparkSession, base: str, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Typed old and new customer rows for every change-event record, with the kind of change."""
    return customer_row_images(records(spark, base, [topic]))


@utc_query
def parse_source_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Origin table, log position, transaction and snapshot marker of every change-event record."""
    ev = events(spark, base, images=False, source=True, transaction=True)
    return ev.select(
        *_RECORD,
        "source_version", "source_connector", "source_name", "source_ts_ms", "source_snapshot", "source_db",
        F.col("schema_name").alias("source_schema"),
        F.col("table_name").alias("source_table"),
        F.col("tx_id").alias("source_txid"),
        F.col("lsn").alias("source_lsn"),
        "source_xmin",
        F.from_json("source_sequence", "array<string>").alias("sequence"),
        "transaction_id", "total_order", "data_collection_order",
    )


def encode_customer_events(rows: DataFrame, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Keyed ``{schema, payload}`` records from typed customer change rows.

    ``rows`` has ``op``, ``ts_ms`` and ``before_*``/``after_*`` columns as
    :func:`parse_row_images` gives them. The key is ``{"id": N}`` of the after
    image, or of the before image for a delete.
    """
    payload = F.struct(
        image_struct("before_", CUSTOMER_ROW).alias("before"),
        image_struct("after_", CUSTOMER_ROW).alias("after"),
        F.col("op").alias("op"),
        F.col("ts_ms").cast("bigint").alias("ts_ms"),
        F.lit(None).cast("struct<id:string,total_order:bigint,data_collection_order:bigint>").alias("transaction"),
    )
    descriptor = envelope_descriptor(topic, rows.select(payload.alias("p")).schema["p"].dataType, REQUIRED_COLUMNS["customers"])
    key = F.to_json(F.struct(F.coalesce(F.col("after_id"), F.col("before_id")).alias("id")),
                    {"ignoreNullFields": "false"})
    return rows.select(*[c for c in _RECORD if c in rows.columns], key.alias("key"),
                       envelope_value(descriptor, payload).alias("value"))


@utc_query
def encode_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Decoded customer change events serialised back into keyed envelope records."""
    rows = parse_row_images(spark, base).where(F.col("kind").isNotNull())
    return encode_customer_events(rows)


@utc_query
def filter_schemas(spark: SparkSession, base: str, include: Sequence[str] = ("inventory",)) -> DataFrame:
    """Change-event records whose origin schema is exactly one of ``include``."""
    ev = events(spark, base, images=False)
    return keep_schemas(ev, include).select(*_RECORD, "schema_name", "table_name", "op")


@utc_query
def route_topic(spark: SparkSession, base: str, prefix: str = "shopdb") -> DataFrame:
    """Each change event's topic as ``prefix.schema.table``, and whether it matches the record's topic."""
    ev = routed(events(spark, base, images=False), prefix)
    return ev.select(*_RECORD, "routed_topic", (F.col("routed_topic") == F.col("topic")).alias("matches"))


def _field_changes(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct update with both images and per column whose value differs."""
    ev = unique_events(
        spark, base, ["schema_name", "table_name", "key", "op", "lsn", "source_ts", "before", "after"], images=True
    ).where((F.col("op") == "u") & F.col("before").isNotNull() & F.col("after").isNotNull())
    cols = F.array_union(F.map_keys("before"), F.map_keys("after"))
    per_col = ev.select("*", F.explode(cols).alias("column_name"))
    old, new = F.col("before")[F.col("column_name")], F.col("after")[F.col("column_name")]
    return ev, per_col.where(~old.eqNullSafe(new)).select(
        "schema_name", "table_name", "key", "key_bytes", "value_digest", "lsn", "column_name",
        old.alias("old_value"), new.alias("new_value"), "source_ts",
    )


@utc_query
def field_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Audit trail: for every update, each column whose value changed, with old and new value."""
    _, changes = _field_changes(spark, base)
    return changes.select(
        "schema_name", "table_name", "key", "lsn", "column_name", "old_value", "new_value", "source_ts"
    )


@utc_query
def column_change_frequency(spark: SparkSession, base: str) -> DataFrame:
    """How often each column changes in updates, per table, and its share of the table's updates."""
    updates, changes = _field_changes(spark, base)
    per_col = changes.groupBy("schema_name", "table_name", "column_name").agg(
        F.count(F.lit(1)).alias("changes")
    )
    totals = updates.groupBy("schema_name", "table_name").agg(F.count(F.lit(1)).alias("_updates")).select(
        F.col("schema_name").alias("_s"), F.col("table_name").alias("_t"), "_updates"
    )
    joined = per_col.join(
        totals, F.col("schema_name").eqNullSafe(F.col("_s")) & F.col("table_name").eqNullSafe(F.col("_t"))
    )
    return joined.select(
        "schema_name", "table_name", "column_name", "changes",
        (F.col("changes") / F.col("_updates")).alias("share"),
    )
