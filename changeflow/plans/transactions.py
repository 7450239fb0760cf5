"""Database transactions as seen in the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import utc_query

from changeflow.functions.scalars import json_int
from changeflow.plans.common import TRANSACTION_TOPIC, records, unique_events


@utc_query
def transaction_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per transaction: event count, tables touched, first and last lsn and commit time."""
    ev = unique_events(spark, base, ["op", "tx_id", "lsn", "source_ts", "schema_name", "table_name"])
    ev = ev.where(F.col("op").isin("c", "u", "d") & F.col("tx_id").isNotNull())
    return ev.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.array_sort(F.collect_set(F.concat("schema_name", F.lit("."), "table_name"))).alias("tables"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.max("source_ts").alias("commit_ts"),
    )


@utc_query
def transaction_markers(spark: SparkSession, base: str, topic: str = TRANSACTION_TOPIC) -> DataFrame:
    """BEGIN and END markers: ``status, id, event_count`` of each marker record."""
    marker = F.from_json(
        F.col("value").cast("string"), "struct<status: string, id: string, event_count: string>"
    )
    return (
        records(spark, base, [topic])
        .select(marker.alias("m"))
        .where(F.col("m.status").isNotNull() & F.col("m.id").isNotNull())
        .select(F.col("m.status").alias("status"), F.col("m.id").alias("id"),
                json_int(F.col("m.event_count")).alias("event_count"))
    )


@utc_query
def incomplete_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions whose events in the log don't match the count their END marker announces."""
    ends = transaction_markers(spark, base).where(F.col("status") == "END")
    expected = ends.groupBy(F.col("id").alias("transaction_id")).agg(
        F.max("event_count").alias("expected"), F.lit(True).alias("_has_end")
    )
    ev = unique_events(spark, base, ["transaction_id"], transaction=True).where(F.col("transaction_id").isNotNull())
    found = ev.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("found"))
    both = expected.join(found, "transaction_id", "full_outer").withColumn("found", F.coalesce("found", F.lit(0)))
    status = (
        F.when(F.col("_has_end").isNull() & (F.col("found") > 0), "no_end")
        .when(F.col("found") < F.col("expected"), "missing_events")
        .when(F.col("found") > F.col("expected"), "extra_events")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "transaction_id", "expected", F.col("found").cast("bigint").alias("found"), "status"
    )
