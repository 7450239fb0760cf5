"""Orders and their purchasers: restated totals, lost purchasers and cohorts of new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.envelope import image_id
from changeflow.functions.scalars import json_int
from changeflow.operators.replica import keyed_effects, latest_state, present_rows, row_effects
from changeflow.plans.common import CUSTOMERS_TOPIC, ORDERS_TOPIC, events
from changeflow.plans.replicas import customer_events, key_lineage
from changeflow.session import utc_query, write_table


@utc_query
def order_totals_restated(spark: SparkSession, base: str) -> DataFrame:
    """Each order date's number of orders and units, once for every day whose changes altered them.

    A day's changes of an order are first reduced to the last one. An order then
    adds to the totals of its present date and takes from those of its former one,
    and the differences are summed by date.
    """
    log = customer_events(spark, base, ORDERS_TOPIC).withColumn("known_on", F.to_date("source_ts")).where("known_on is not null")
    changes = keyed_effects(log, {"id": "bigint"}, {"order_date": "int", "quantity": "bigint"}, keep=["known_on"])
    by_day = Window.partitionBy("id").orderBy("known_on")
    known = changes.groupBy("id", "known_on").agg(F.max(F.struct("lsn", "is_set", "order_date", "quantity")).alias("last"))
    known = known.withColumn("now", F.max("last").over(by_day)).withColumn("was", F.lag("now").over(by_day))
    part = lambda state, sign: F.when(F.col(state)["is_set"], F.struct(
        F.col(state)["order_date"].alias("order_date"), F.lit(sign).alias("orders"), (sign * F.coalesce(F.col(state)["quantity"], F.lit(0))).alias("units")))
    moves = known.select("known_on", F.explode(F.array(part("now", 1), part("was", -1))).alias("m")).where("m.order_date is not null")
    daily = moves.groupBy("m.order_date", "known_on").agg(F.sum("m.orders").alias("orders"), F.sum("m.units").alias("units"))
    so_far = Window.partitionBy("order_date").orderBy("known_on")
    return daily.where("orders <> 0 or units <> 0").select(
        F.date_from_unix_date("order_date").alias("order_date"), "known_on",
        F.sum("orders").over(so_far).alias("orders"), F.sum("units").over(so_far).alias("units"))


@utc_query
def orphaned_orders(spark: SparkSession, base: str) -> DataFrame:
    """Current orders without a current purchaser, why, and the id that a moved purchaser has now."""
    effects = row_effects(customer_events(spark, base), columns=[], keep=["op"])
    ids = write_table(latest_state(effects, columns=["op"]), "customer-ids")
    current = ids.where("is_set").select(F.col("id").alias("final_id"), F.col("id").alias("current_id"))
    moved_to = key_lineage(spark, base).join(current, "final_id").select("id", "current_id")
    reason = F.when(~F.col("is_set"), F.when(F.col("op") == "d", "deleted").otherwise("moved"))
    purchasers = ids.join(moved_to, "id", "left").select(F.col("id").alias("purchaser"), "is_set", reason.alias("reason"), "current_id")

    placed = keyed_effects(customer_events(spark, base, ORDERS_TOPIC), {"id": "bigint"}, {"purchaser": "bigint"})
    orders = present_rows(latest_state(placed, columns=["purchaser"]), columns=["purchaser"])
    found = orders.join(purchasers, "purchaser", "left").where("is_set is null or not is_set")
    return found.select(
        F.col("id").alias("order_id"), "purchaser",
        F.when(F.col("purchaser").isNull(), "missing").otherwise(F.coalesce("reason", F.lit("unknown"))).alias("reason"),
        F.when(F.col("reason") == "moved", F.col("current_id")).alias("current_id"))


@utc_query
def customer_cohort_orders(spark: SparkSession, base: str) -> DataFrame:
    """For each day's new customers, how many of them order on each day after.

    A customer's day of creation and days with orders meet in one aggregation; it
    holds at most one entry for each day of the log.
    """
    log = events(spark, base, [CUSTOMERS_TOPIC, ORDERS_TOPIC], images=True).where("op = 'c' and event_time is not null")
    joins, day = F.col("topic") == CUSTOMERS_TOPIC, F.to_date("event_time")
    who = F.when(joins, image_id(F.col("after"))).otherwise(json_int(F.col("after")["purchaser"]))
    customers = log.select(who.alias("id"), F.when(joins, day).alias("joined"), F.when(~joins, day).alias("ordered")).where("id is not null").groupBy("id").agg(
        F.min("joined").alias("created_day"), F.collect_set("ordered").alias("days")).where("created_day is not null")
    after = F.filter(F.transform("days", lambda d: F.datediff(d, "created_day")), lambda n: n >= 0)
    steps = customers.select("created_day", after.alias("after"), F.explode(F.array_union(after, F.array(F.lit(0)))).alias("days_after"))
    counts = steps.groupBy("created_day", "days_after").agg(
        F.count("*").alias("n"), F.count_if(F.array_contains("after", F.col("days_after"))).alias("ordering_customers"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("n"))).over(Window.partitionBy("created_day"))
    return counts.select("created_day", "days_after", size.alias("customers"), "ordering_customers")
