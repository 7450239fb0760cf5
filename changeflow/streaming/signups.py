"""New customers and the orders of their first days, matched as both arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.envelope import change_events, image_id, may_have_op
from changeflow.functions.scalars import json_int
from changeflow.operators.windows import event_watermark


def orders_after_signup(records: DataFrame, out: str, checkpoint: str, customers: str = "shopdb.inventory.customers", orders: str = "shopdb.inventory.orders",
                        within: str = "7 days", late: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Store each sign-up with every order that the customer places ``within`` that time, or alone if there is none.

    A match is written as soon as both events are there, a sign-up without orders
    once no order can still come: its time is over by the clocks of both topics,
    less ``late``. What can no longer match leaves the state.
    """
    def created(topic: str, names: dict[str, Column], time: str) -> DataFrame:
        inserts = records.where((F.col("topic") == topic) & may_have_op(F.col("value"), "c"))
        events = change_events(inserts, images=True, source=True).where("op = 'c' and event_time is not null and lsn is not null")
        rows = events.select(*(c.alias(n) for n, c in names.items()), F.col("event_time").alias(time)).where(F.col(next(iter(names))).isNotNull())
        # copies carry one time, which lets the state forget them
        return event_watermark(rows, time, late).dropDuplicates([*list(names)[:2], time])

    after = F.col("after")
    signups = created(customers, {"customer_id": image_id(after), "signup_lsn": F.col("lsn")}, "signed_up_at")
    placed = created(orders, {"order_id": image_id(after), "order_lsn": F.col("lsn"), "purchaser": json_int(after["purchaser"])}, "ordered_at")
    match = F.expr(f"purchaser = customer_id and ordered_at >= signed_up_at and ordered_at <= signed_up_at + interval {within}")
    rows = signups.join(placed, match, "left_outer").drop("purchaser")
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
