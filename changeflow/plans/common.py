"""Inputs shared by the analyses: decoded change events, optionally de-duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.envelope import change_events, image_id
from changeflow.operators.dedupe import distinct_events
from changeflow.sources.records import change_records

CUSTOMERS_TOPIC = "shopdb.inventory.customers"
ORDERS_TOPIC = "shopdb.inventory.orders"
STOCK_TOPIC = "shopdb.inventory.stock"
HEARTBEAT_TOPIC = "__heartbeat.shopdb"
TRANSACTION_TOPIC = "shopdb.transaction"


def records(spark: SparkSession, base: str, topics: Sequence[str] | None = None) -> DataFrame:
    """The change log under ``base``, limited to ``topics`` (a filter the Parquet scan prunes on)."""
    df = change_records(spark, base)
    return df.where(F.col("topic").isin(*topics)) if topics else df


def events(spark: SparkSession, base: str, topics: Sequence[str] | None = None, **decode) -> DataFrame:
    """Decoded change events, one per record row (repeated rows included)."""
    return change_events(records(spark, base, topics), **decode)


def unique_events(
    spark: SparkSession,
    base: str,
    columns: Sequence[str],
    topics: Sequence[str] | None = None,
    extra: Sequence[Column] = (),
    **decode,
) -> DataFrame:
    """Distinct change events (copies by topic, key and value bytes are one), with ``copies``."""
    decode.setdefault("images", False)
    ev = events(spark, base, topics, digest=True, **decode)
    return distinct_events(ev, columns, extra)


def owner_id(before: Column, after: Column) -> Column:
    """The row an event belongs to: ``after.id``, or ``before.id`` when there is no after image."""
    return F.when(after.isNotNull(), image_id(after)).otherwise(image_id(before))
