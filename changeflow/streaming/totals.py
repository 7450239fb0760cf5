"""Customer documents with the totals of their orders, kept current from both change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.envelope import change_events
from changeflow.functions.scalars import json_int
from changeflow.operators.replica import latest_state, merge_state, row_effects
from changeflow.schemas import OPERATIONS
from changeflow.streaming.sinks import batch_sink
from changeflow.streaming.tables import KeyedTable

CUSTOMER = ["first_name", "last_name", "email"]
ORDER = ["purchaser", "quantity", "order_date"]
#: Holds for the days that are kept: what sums to nothing has left.
COUNTS = "orders <> 0 or units <> 0"


def _orders(root: str, slots: int) -> KeyedTable:
    return KeyedTable(f"{root}/orders", "id bigint, lsn bigint, is_set boolean, purchaser string, quantity string, order_date string", ["id"], slots)


def _accounts(root: str, slots: int) -> KeyedTable:
    """A row for each customer id that has a customer row, a removed one or orders; ``days`` sums the orders by order date."""
    return KeyedTable(f"{root}/accounts", "id bigint, lsn bigint, is_set boolean, first_name string, last_name string, email string, "
                      "days array<struct<order_date:int,orders:bigint,units:bigint>>", ["id"], slots)


def customer_order_totals(records: DataFrame, root: str, checkpoint: str, customers: str = "shopdb.inventory.customers",
                          orders: str = "shopdb.inventory.orders", slots: int = 64, trigger: dict | None = None) -> StreamingQuery:
    """Keep one document per customer, with the totals of that customer's current orders.

    A micro-batch first merges its order changes into the stored orders. What the
    touched slots held before and hold now, summed with opposite signs by purchaser
    and order date, is exactly what has changed, whether an order came, went, was
    edited or got another purchaser. These differences and the changed customer
    rows are then merged into the stored accounts. Read the documents with
    :func:`read_order_totals`.
    """
    events = change_events(records.where(F.col("topic").isin(customers, orders)), images=True, source=True)
    events = events.where(F.col("op").isin(*OPERATIONS) & F.col("lsn").isNotNull()).select("topic", "op", "lsn", "before", "after")

    def merge(batch: DataFrame, epoch: int) -> None:
        spark, stored, accounts = batch.sparkSession, _orders(root, slots), _accounts(root, slots)
        # slots are chosen before they are merged, so what both steps use is kept
        latest = _latest_effects(batch, {customers: CUSTOMER, orders: ORDER}).persist()
        try:
            changed = latest.where(F.col("topic") == orders).select("id", "lsn", "is_set", *ORDER)
            touched = stored.merge(changed, epoch, lambda rows: merge_state(rows, changed, columns=ORDER))
            differences = _differences(stored.read(spark, epoch, touched), stored.read(spark, epoch + 1, touched)).persist()
            try:
                rows = latest.where(F.col("topic") == customers).select("id", "lsn", "is_set", *CUSTOMER)
                ids = rows.select("id").unionByName(differences.select("id"))
                accounts.merge(ids, epoch, lambda held: _merged_accounts(held, rows, differences))
            finally:
                differences.unpersist()
        finally:
            latest.unpersist()

    return batch_sink(events, merge, checkpoint, trigger=trigger)


def _latest_effects(events: DataFrame, tables: dict[str, list[str]]) -> DataFrame:
    """The latest effect on each row, by topic; ``tables`` names the columns that each topic's rows have."""
    columns = [c for names in tables.values() for c in names]
    own = [F.when(F.col("topic") == topic, F.col(c)).alias(c) for topic, names in tables.items() for c in names]
    effects = row_effects(events, columns, keep=["topic"]).select("topic", "id", "lsn", "is_set", *own)
    return latest_state(effects, ["topic", "id"], columns)


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``id, order_date, orders, units``: by how much the orders of each purchaser and date changed."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.where("is_set").select(
            json_int(F.col("purchaser")).alias("id"), json_int(F.col("order_date")).try_cast("int").alias("order_date"),
            F.lit(sign).cast("bigint").alias("orders"), (sign * F.coalesce(json_int(F.col("quantity")), F.lit(0))).alias("units"))

    return _summed(signed(old, -1).unionByName(signed(new, 1)).where(F.col("id").isNotNull())).where(COUNTS)


def _summed(days: DataFrame) -> DataFrame:
    return days.groupBy("id", "order_date").agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))


def _merged_accounts(held: DataFrame, rows: DataFrame, differences: DataFrame) -> DataFrame:
    customers = merge_state(held.where(F.col("lsn").isNotNull()), rows, columns=CUSTOMER)
    # an id without any orders keeps a row, with an empty list
    days = _summed(held.select("id", F.inline_outer("days")).unionByName(differences))
    # a customer has one entry for each date with orders, however many orders there are
    entry = F.when(F.expr(COUNTS), F.struct("order_date", "orders", "units"))
    days = days.groupBy("id").agg(F.collect_list(entry).alias("days"))
    return customers.join(days, "id", "full").select(
        "id", "lsn", F.coalesce("is_set", F.lit(False)).alias("is_set"), *CUSTOMER, F.coalesce("days", F.array()).alias("days"))


def read_order_totals(spark: SparkSession, root: str, slots: int = 64) -> DataFrame:
    """The current documents: a customer's row, number of orders, units and latest order date."""
    days = F.col("days")
    total = lambda name: F.aggregate(days, F.lit(0).cast("bigint"), lambda sum_, day: sum_ + day[name])
    return _accounts(root, slots).read(spark).where("is_set").select(
        "id", *CUSTOMER, total("orders").alias("orders"), total("units").alias("units"),
        F.date_from_unix_date(F.array_max(days["order_date"])).alias("last_order_date"))
