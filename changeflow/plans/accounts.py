"""Customer accounts that may have been taken over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.envelope import image_id
from changeflow.functions.scalars import json_int
from changeflow.operators.sequence import with_prior_max
from changeflow.plans.common import CUSTOMERS_TOPIC, ORDERS_TOPIC, events
from changeflow.plans.replicas import LSN_WIDTH
from changeflow.session import utc_query


@utc_query
def change_pattern_match(spark: SparkSession, base: str, period_ms: int = 86_400_000) -> DataFrame:
    """Orders placed within a period after both the e-mail address and the phone number of their purchaser changed.

    Changes and orders of a customer form one sequence by log position, in which
    each order takes the latest change of either kind before it. The sequence is
    cut into stretches whose latest changes combine, so a customer with very many
    events is spread over tasks.
    """
    log = events(spark, base, [CUSTOMERS_TOPIC, ORDERS_TOPIC], images=True, source=True).where("lsn is not null and source_ts_ms is not null")
    before, after, change = F.col("before"), F.col("after"), F.struct("lsn", F.col("source_ts_ms").alias("ms"))
    changed = lambda c: F.when(~before[c].eqNullSafe(after[c]), change)
    edits = log.where((F.col("topic") == CUSTOMERS_TOPIC) & (F.col("op") == "u") & before.isNotNull() & after.isNotNull()).select(
        image_id(after).alias("id"), "lsn", F.lit(1).alias("tag"), changed("email").alias("email"), changed("phone").alias("phone"),
        F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("bigint").alias("ms")).where("email is not null or phone is not null")
    none = F.lit(None).cast("struct<lsn:bigint,ms:bigint>")
    orders = log.where((F.col("topic") == ORDERS_TOPIC) & (F.col("op") == "c")).select(
        json_int(after["purchaser"]).alias("id"), "lsn", F.lit(0).alias("tag"), none.alias("email"), none.alias("phone"),
        image_id(after).alias("order_id"), F.col("source_ts_ms").alias("ms")).where("order_id is not null").dropDuplicates(["order_id", "lsn"])
    rows = edits.unionByName(orders).where("id is not null")
    for kind in ("email", "phone"):  # an order comes before changes at its own position
        rows = with_prior_max(rows, ["id"], ["lsn", "tag"], kind, f"last_{kind}", width=LSN_WIDTH)
    recent = lambda kind: F.col("ms") - F.col(f"last_{kind}.ms") <= period_ms
    return rows.where((F.col("tag") == 0) & recent("email") & recent("phone")).select(
        "order_id", F.col("lsn").alias("order_lsn"), F.col("id").alias("purchaser"), F.col("last_email.lsn").alias("email_lsn"), F.col("last_phone.lsn").alias("phone_lsn"))
