"""Stock over time: when products ran out, and when stock covered an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.intervals import overlapping
from changeflow.operators.replica import keyed_effects, row_versions
from changeflow.operators.sequence import with_previous, with_prior_max
from changeflow.plans.common import ORDERS_TOPIC, STOCK_TOPIC
from changeflow.plans.replicas import LSN_WIDTH, customer_events
from changeflow.session import utc_query, write_table

STOCK_KEY = {"warehouse_id": "int", "product_id": "bigint"}


@utc_query
def stock_out_periods(spark: SparkSession, base: str) -> DataFrame:
    """Every period in which a warehouse had none of a product, with the lowest quantity recorded in it.

    A period runs from the change that brings the quantity to 0 or less until the
    next one above 0 or the row's removal. Each change takes the latest beginning
    before it, in stretches of the log, so a row that changes all the time is
    spread over tasks.
    """
    log = customer_events(spark, base, STOCK_TOPIC).where("source_ts is not null")
    changes = keyed_effects(log, STOCK_KEY, {"quantity": "int"}, remove_on_move=False, keep=["source_ts"])
    key = list(STOCK_KEY)
    steps = changes.where("not is_set or quantity is not null").groupBy(*key, "lsn").agg(
        F.max(F.struct("is_set", "quantity", "source_ts")).alias("e")).select(*key, "lsn", "e.quantity", "e.source_ts")
    steps = steps.withColumn("out", F.coalesce(F.col("quantity") <= 0, F.lit(False)))
    steps = with_previous(steps, key, ["lsn"], ["out"], width=LSN_WIDTH).withColumn("was_out", F.coalesce("prev_out", F.lit(False)))
    begins = F.when(F.col("out") & ~F.col("was_out"), F.struct("lsn", "source_ts"))
    steps = with_prior_max(steps, key, ["lsn"], begins, "begin", width=LSN_WIDTH, inclusive=True)
    periods = steps.where("out or was_out").groupBy(*key, "begin").agg(
        F.max(F.when(~F.col("out"), F.col("source_ts"))).alias("out_to"), F.min(F.when(F.col("out"), F.col("quantity"))).alias("lowest_quantity"))
    return periods.select(*key, F.col("begin.lsn").alias("from_lsn"), F.col("begin.source_ts").alias("out_from"), "out_to", "lowest_quantity")


@utc_query
def history_overlap_join(spark: SparkSession, base: str) -> DataFrame:
    """For each version of an order, when and in which warehouses the stock of its product would have covered it."""
    def versions(topic: str, key: dict[str, str], columns: dict[str, str]) -> DataFrame:
        log = customer_events(spark, base, topic).where("source_ts is not null")
        rows = row_versions(keyed_effects(log, key, columns, keep=["source_ts"]), list(key), list(columns), LSN_WIDTH)
        return write_table(rows.where("quantity is not null and product_id is not null"), "versions")

    orders = versions(ORDERS_TOPIC, {"id": "bigint"}, {"product_id": "bigint", "quantity": "int"})
    stock = versions(STOCK_TOPIC, STOCK_KEY, {"quantity": "int"})
    pairs = overlapping(orders, stock, ["product_id"], "lsn", "next_lsn").where("right.quantity >= left.quantity")
    return pairs.select(
        F.col("left.id").alias("order_id"), F.col("left.lsn").alias("order_lsn"), "right.warehouse_id", F.col("right.lsn").alias("stock_lsn"),
        "left.product_id", F.col("left.quantity").alias("order_quantity"), F.col("right.quantity").alias("stock_quantity"),
        F.greatest("left.valid_from", "right.valid_from").alias("covered_from"), F.least("left.valid_to", "right.valid_to").alias("covered_to"))
