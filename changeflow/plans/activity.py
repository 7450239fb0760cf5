"""How much changes where and when: counts, rollups, lags and per-key activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.session import utc_query

from changeflow.functions.envelope import image_id
from changeflow.operators.sequence import with_previous, with_prior_max
from changeflow.operators.topk import top_k
from changeflow.operators.windows import count_by_window, flatten_window
from changeflow.operators.dedupe import distinct_records
from changeflow.functions.envelope import change_events
from changeflow.operators.dedupe import distinct_events
from changeflow.plans.common import CUSTOMERS_TOPIC, events, owner_id, records, unique_events

_ORIGIN = ["schema_name", "table_name"]
HOUR_MS = 3_600_000


@utc_query
def change_counts_by_table_op(spark: SparkSession, base: str) -> DataFrame:
    """Change events per origin table and operation: distinct events and raw records."""
    ev = unique_events(spark, base, [*_ORIGIN, "op"])
    return ev.groupBy(*_ORIGIN, "op").agg(
        F.count(F.lit(1)).alias("events"), F.sum("copies").alias("records")
    )


@utc_query
def op_counts_by_window(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Distinct events per table, operation and epoch-aligned event-time window."""
    ev = unique_events(spark, base, [*_ORIGIN, "op", "event_time"])
    counts = count_by_window(ev, time="event_time", size=size, by=[*_ORIGIN, "op"])
    return flatten_window(counts)


@utc_query
def change_volume_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily distinct events rolled up over schema, table and operation, with a grand total.

    ``rollup(day, schema, table, op)`` yields exactly the grouping sets
    (schema, table, op, day), (schema, table, day), (schema, day), (day) and ();
    ``level`` counts the rolled-up columns.
    """
    ev = unique_events(spark, base, [*_ORIGIN, "op", "source_ts"]).withColumn("day", F.to_date("source_ts"))
    rolled = ev.rollup("day", "schema_name", "table_name", "op").agg(
        F.count(F.lit(1)).alias("events"),
        (F.grouping("day") + F.grouping("schema_name") + F.grouping("table_name") + F.grouping("op"))
        .cast("int").alias("level"),
    )
    return rolled.select("level", *_ORIGIN, "op", "day", "events")


def _op_count(op: str):
    return F.count(F.when(F.col("op") == op, True))


@utc_query
def hourly_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per table and event-time hour: events, counts per operation and distinct keys touched."""
    ev = unique_events(spark, base, [*_ORIGIN, "op", "event_time"]).where(F.col("event_time").isNotNull())
    return (
        ev.withColumn("hour", F.date_trunc("hour", "event_time"))
        .groupBy(*_ORIGIN, "hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            _op_count("c").alias("inserts"),
            _op_count("u").alias("updates"),
            _op_count("d").alias("deletes"),
            _op_count("r").alias("snapshot_reads"),
            F.countDistinct("key_bytes").alias("distinct_keys"),
        )
    )


@utc_query
def top_changed_keys(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` keys of each table with the most distinct events (ties by key text)."""
    ev = unique_events(spark, base, [*_ORIGIN, "key"]).where(F.col("key").isNotNull())
    per_key = ev.groupBy(*_ORIGIN, "key").agg(F.count(F.lit(1)).alias("changes"))
    ranked = top_k(
        per_key, _ORIGIN, [F.col("changes").desc(), F.col("key").asc()], k, salt=F.xxhash64("key")
    )
    return ranked.select(*_ORIGIN, F.col("rank").cast("int").alias("rank"), "key", "changes")


@utc_query
def key_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Each key's life in the log: first and last change, event count, last operation."""
    ev = unique_events(
        spark, base, [*_ORIGIN, "key", "op", "lsn", "source_ts"], extra=[F.max("offset").alias("last_offset")]
    ).where(F.col("key").isNotNull() & F.col("lsn").isNotNull())
    out = ev.groupBy(*_ORIGIN, "key").agg(
        F.min("source_ts").alias("first_source_ts"),
        F.max("source_ts").alias("last_source_ts"),
        F.count(F.lit(1)).alias("events"),
        F.max_by("op", F.struct("lsn", "last_offset")).alias("last_op"),
    )
    return out.withColumn("deleted", F.coalesce(F.col("last_op") == "d", F.lit(False)))


@utc_query
def net_row_count_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Hourly net row change per table (inserts and snapshot reads add, deletes remove) and its running total."""
    ev = unique_events(spark, base, [*_ORIGIN, "op", "source_ts"]).where(F.col("source_ts").isNotNull())
    delta = F.when(F.col("op").isin("c", "r"), 1).when(F.col("op") == "d", -1).otherwise(0)
    hourly = (
        ev.withColumn("hour", F.date_trunc("hour", "source_ts"))
        .groupBy(*_ORIGIN, "hour")
        .agg(F.sum(delta).cast("bigint").alias("net"))
    )
    # One row per table and hour: this window sees a few thousand rows per table.
    w = Window.partitionBy(*_ORIGIN).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("running", F.sum("net").over(w))


@utc_query
def capture_lag_by_table_hour(spark: SparkSession, base: str) -> DataFrame:
    """Capture lag (event time minus commit time, ms) per table and commit hour."""
    ev = unique_events(spark, base, [*_ORIGIN, "event_ms", "source_ts_ms", "source_ts"])
    lagged = ev.where(F.col("event_ms").isNotNull() & F.col("source_ts_ms").isNotNull()).withColumn(
        "lag_ms", F.col("event_ms") - F.col("source_ts_ms")
    )
    return (
        lagged.withColumn("hour", F.date_trunc("hour", "source_ts"))
        .groupBy(*_ORIGIN, "hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.avg("lag_ms").alias("avg_lag_ms"),
        )
    )


@utc_query
def delivery_lag_by_partition(spark: SparkSession, base: str) -> DataFrame:
    """Time from capture to the log (record timestamp minus event time) per topic partition."""
    ev = events(spark, base, images=False, source=False).where(F.col("event_ms").isNotNull())
    ev = distinct_records(ev.select("topic", "partition", "offset", "timestamp", "event_ms"))
    lag = F.unix_millis(F.col("timestamp")) - F.col("event_ms")
    return ev.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(lag).alias("avg_delivery_ms"),
        F.max(lag).alias("max_delivery_ms"),
    )


@utc_query
def snapshot_phase_summary(spark: SparkSession, base: str) -> DataFrame:
    """The initial snapshot per topic: rows read, time span, first/last markers, distinct lsn."""
    ev = unique_events(spark, base, ["op", "source_ts", "source_snapshot", "lsn"]).where(F.col("op") == "r")
    return ev.groupBy("topic").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("source_ts").alias("first_source_ts"),
        F.max("source_ts").alias("last_source_ts"),
        F.count(F.when(F.col("source_snapshot") == "first", True)).alias("marked_first"),
        F.count(F.when(F.col("source_snapshot") == "last", True)).alias("marked_last"),
        F.countDistinct("lsn").alias("distinct_lsn"),
    )


@utc_query
def key_history(spark: SparkSession, base: str, id: int = 77, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Every distinct change event of one row id, for support and debugging.

    An image holding the id as a JSON integer (or digit string) contains its
    digits, so records without them are dropped by a byte search before any
    JSON is parsed; on a large log that skips the parse for almost every record.
    """
    recs = records(spark, base, [topic])
    recs = recs.where(F.col("value").cast("string").contains(str(int(id))))
    ev = distinct_events(
        change_events(recs, images=True, source=True, digest=True),
        ["op", "lsn", "source_ts", "event_ms", "before", "after"],
    )
    hit = (image_id(F.col("before")) == F.lit(id)) | (image_id(F.col("after")) == F.lit(id))
    return ev.where(F.coalesce(hit, F.lit(False))).select(
        "lsn", "op", "source_ts", F.col("event_ms").alias("ts_ms"), "before", "after"
    )


@utc_query
def change_bursts_per_key(
    spark: SparkSession, base: str, gap_ms: int = 30_000, topic: str = CUSTOMERS_TOPIC
) -> DataFrame:
    """Sessions of each row's changes: events closer than ``gap_ms`` in event time share one.

    Sequencing runs per (id, hour bucket) so one very busy id still spreads
    over many tasks; see :mod:`changeflow.operators.sequence`.
    """
    ev = unique_events(spark, base, ["event_ms", "before", "after"], topics=[topic], images=True)
    ev = ev.select(owner_id(F.col("before"), F.col("after")).alias("id"), "event_ms", "key_bytes", "value_digest")
    ev = ev.where(F.col("id").isNotNull() & F.col("event_ms").isNotNull())
    # The digest breaks ties between events of equal time, so both windows
    # below see one and the same order.
    order = ["event_ms", "value_digest", "key_bytes"]
    ev = with_previous(ev, ["id"], order, ["event_ms"], width=HOUR_MS)
    starts = F.when(
        F.col("prev_event_ms").isNull() | (F.col("event_ms") - F.col("prev_event_ms") >= gap_ms), F.col("event_ms")
    )
    ev = with_prior_max(ev, ["id"], order, starts, "session_ms", width=HOUR_MS, inclusive=True)
    sessions = ev.groupBy("id", "session_ms").agg(
        F.count(F.lit(1)).alias("events"), F.max("event_ms").alias("last_ms")
    )
    return sessions.select(
        "id",
        F.timestamp_millis("session_ms").alias("session_start"),
        F.timestamp_millis(F.col("last_ms") + gap_ms).alias("session_end"),
        "events",
    )
