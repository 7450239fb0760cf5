"""Insert counting over the customers topic, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import utc_query

from changeflow.functions.envelope import insert_rows
from changeflow.operators.dedupe import distinct_records
from changeflow.operators.sequence import with_prior_max
from changeflow.operators.windows import count_by_window, flatten_window
from changeflow.plans.common import CUSTOMERS_TOPIC, records

# The arrival order is one sequence over the whole topic, so the bucket width
# alone bounds the rows one task sorts: a minute of arrivals per bucket.
ARRIVAL_WIDTH_MS = 60_000


@utc_query
def customer_inserts(spark: SparkSession, base: str, topic: str = CUSTOMERS_TOPIC, keep=()) -> DataFrame:
    """Insert rows ``(op, ts_ms, ts_s)`` of one topic, every record row counted."""
    return insert_rows(records(spark, base, [topic]), keep=keep)


@utc_query
def insert_counts_batch(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Inserts per epoch-aligned event-time window over the whole log, open windows included."""
    return flatten_window(count_by_window(customer_inserts(spark, base), time="ts_s", size=size))


@utc_query
def sliding_insert_counts(
    spark: SparkSession, base: str, size: str = "1 minute", slide: str = "10 seconds"
) -> DataFrame:
    """Inserts per sliding event-time window: ``size`` long, starting every ``slide``."""
    counts = count_by_window(customer_inserts(spark, base), time="ts_s", size=size, slide=slide)
    return flatten_window(counts)


@utc_query
def late_insert_drops(
    spark: SparkSession, base: str, size_ms: int = 10_000, delay_ms: int = 10_000, topic: str = CUSTOMERS_TOPIC
) -> DataFrame:
    """Inserts that a watermarked windowed count drops as too late, as a side output.

    Records are taken in arrival order (broker timestamp, then partition and
    offset). Before each record the watermark is the greatest insert time that
    arrived earlier minus ``delay_ms``; an insert is dropped when its window
    ends at or before that watermark. This is the finest micro-batch split, so
    any coarser split drops a subset of these rows.
    """
    rows = customer_inserts(spark, base, topic, keep=["topic", "partition", "offset", "timestamp"])
    rows = distinct_records(rows.where(F.col("ts_s").isNotNull()))
    rows = rows.withColumn("_arrival_ms", F.unix_millis("timestamp")).withColumn("_event_ms", F.unix_millis("ts_s"))
    seen = with_prior_max(
        rows, [], ["_arrival_ms", "partition", "offset"], "_event_ms", "_max_before", width=ARRIVAL_WIDTH_MS
    )
    start = F.col("_event_ms") - F.pmod(F.col("_event_ms"), F.lit(size_ms))
    late = seen.withColumn("_start", start).withColumn("_watermark", F.col("_max_before") - delay_ms)
    return late.where(F.col("_start") + size_ms <= F.col("_watermark")).select(
        "topic", "partition", "offset", "timestamp", "ts_s",
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        F.timestamp_millis("_watermark").alias("watermark"),
    )
