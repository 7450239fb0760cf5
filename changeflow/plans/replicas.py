"""Rebuilding tables from the change log: replicas, as-of views, histories and lineage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import utc_query

from changeflow.functions.envelope import image_id
from changeflow.functions.scalars import json_int, utf8_text
from changeflow.operators.dedupe import distinct_events
from changeflow.operators.replica import IMAGE_COLUMNS, latest_state, present_rows, row_effects
from changeflow.operators.sequence import with_previous, with_prior_max
from changeflow.plans.common import CUSTOMERS_TOPIC, ORDERS_TOPIC, STOCK_TOPIC, events, records
from changeflow.schemas import OPERATIONS
from changeflow.session import shared_dir, write_table
from changeflow.sources.records import rows_at, with_places
from changeflow.plans.snapshots import version_rows
from changeflow.streaming.tables import KeyedTable

LSN_WIDTH = 1 << 36


def _ms(moment: str) -> int:
    """Epoch milliseconds of an ISO time; a time without zone is UTC."""
    dt = datetime.fromisoformat(moment)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


@utc_query
def customer_events(spark: SparkSession, base: str, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Decoded events of one topic with op c, u, d or r and a log position."""
    ev = events(spark, base, [topic], images=True, source=True)
    return ev.where(F.col("op").isin(*OPERATIONS) & F.col("lsn").isNotNull())


@utc_query
def replica_as_of(spark: SparkSession, base: str, as_of_ms: int | None = None, topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """The table rebuilt from events committed at or before ``as_of_ms`` (all events if None)."""
    ev = customer_events(spark, base, topic)
    if as_of_ms is not None:
        ev = ev.where(F.col("source_ts_ms") <= F.lit(as_of_ms))
    return present_rows(latest_state(row_effects(ev)))


def stored_replica(spark: SparkSession, path: str) -> KeyedTable:
    """The customers replica kept under ``path``, with the ids that left."""
    return KeyedTable(path, "id bigint, is_set boolean, first_name string, last_name string, email string, phone string, lsn bigint", ["id"])


def merge_replica(effects: DataFrame, path: str | None) -> DataFrame:
    """Merge effects into the customers replica under ``path`` and return its present rows.

    Ids that left stay stored with their log position, so a change older than the
    stored one never overwrites it. Until the merge is complete, readers see the
    table as it was. Without a path the replica starts anew in the shared folder.
    """
    if path is None:
        return write_table(present_rows(latest_state(effects)), "replica")
    changes = write_table(latest_state(effects), "replica-changes")
    replica = stored_replica(effects.sparkSession, path)
    replica.merge_next(changes, lambda stored: latest_state(stored.unionByName(changes)))
    return present_rows(replica.read(effects.sparkSession))


@utc_query
def current_state_replica(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The current customers table: every change merged into what ``path`` holds, greatest lsn per id wins."""
    return merge_replica(row_effects(customer_events(spark, base)), path)


@utc_query
def table_as_of(spark: SparkSession, base: str, as_of: str = "2025-03-10 00:00:00") -> DataFrame:
    """The customers table as it stood at ``as_of`` (UTC), from events committed by then."""
    return replica_as_of(spark, base, _ms(as_of))


@utc_query
def scd2_customer_history(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Type-2 history: one row per version of each customer with its validity interval."""
    ev = customer_events(spark, base)
    eff = row_effects(ev, keep=["source_ts"])
    # Copies with equal id and lsn are one; a set outranks a removal at one lsn.
    eff = eff.groupBy("id", "lsn").agg(
        F.max_by(F.struct("is_set", *IMAGE_COLUMNS, "source_ts"), F.struct("is_set", *IMAGE_COLUMNS)).alias("e")
    ).select("id", "lsn", "e.*")
    seq = with_previous(eff, ["id"], ["lsn"], ["source_ts"], width=LSN_WIDTH, prefix="next_", reverse=True)
    versions = seq.where(F.col("is_set"))
    rows = versions.select(
        "id", "lsn", *IMAGE_COLUMNS,
        F.col("source_ts").alias("valid_from"),
        F.col("next_source_ts").alias("valid_to"),
        F.col("next_source_ts").isNull().alias("is_current"),
    )
    return write_table(rows, "history", path)


@utc_query
def key_lineage(spark: SparkSession, base: str) -> DataFrame:
    """For each id whose row moved to a new id, the id it has now and the number of moves.

    Moves form a map old id -> new id (the latest move of each id wins).
    Chains are followed by pointer doubling: each round joins the map with
    itself, so a chain of length n needs about log2(n) rounds. Rows whose path
    runs into a cycle get null. Each round's state is checkpointed into the
    shared folder to keep the plan short.
    """
    ev = events(spark, base, [CUSTOMERS_TOPIC], images=True, source=True)
    return follow_moves(ev)


def follow_moves(ev: DataFrame) -> DataFrame:
    """Final id and hop count of every moved row id, from decoded change events (see :func:`key_lineage`)."""
    ev = ev.select(image_id(F.col("before")).alias("src"), image_id(F.col("after")).alias("dst"), "lsn")
    moves = ev.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return follow_links(moves.groupBy("src").agg(F.max_by("dst", F.struct("lsn", "dst")).alias("dst")))


def follow_links(edges: DataFrame) -> DataFrame:
    """Where each ``src`` leads by following ``src -> dst``, and in how many steps; null if it runs into a cycle.

    ``edges`` has one row per ``src``.
    """
    shared_dir(edges.sparkSession)
    state = edges.select(F.col("src").alias("id"), F.col("dst").alias("ptr"), F.lit(1).alias("hops"))
    domain = edges.select(F.col("src").alias("_k"))
    state = state.join(domain, state.ptr == domain._k, "left").select(
        "id", "ptr", "hops", F.col("_k").isNull().alias("done")
    ).checkpoint()
    n = state.count()
    bound = n + 1
    while True:
        active = state.where(~F.col("done") & (F.col("hops") <= bound))
        if active.limit(1).count() == 0:
            break
        nxt = state.select(F.col("id").alias("_id"), F.col("ptr").alias("_ptr"), F.col("hops").alias("_hops"),
                           F.col("done").alias("_done"))
        step = state.join(nxt, state.ptr == nxt._id, "left")
        go = ~F.col("done") & (F.col("hops") <= bound) & F.col("_id").isNotNull()
        state = step.select(
            "id",
            F.when(go, F.col("_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(go, F.col("hops") + F.col("_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(go, F.col("_done")).otherwise(F.col("done")).alias("done"),
        ).checkpoint()
    ok = F.col("done") & (F.col("hops") <= bound)
    return state.select(
        "id",
        F.when(ok, F.col("ptr")).alias("final_id"),
        F.when(ok, F.col("hops")).cast("int").alias("hops"),
    )


@utc_query
def snapshot_vs_replica_reconcile(spark: SparkSession, base: str, version: int = 3) -> DataFrame:
    """Ids where the replica rebuilt to a copy's time and the copy itself disagree."""
    copy = version_rows(spark, base, "customer_snapshots", version)
    taken_ms = copy.agg(F.max(F.unix_millis("taken_at"))).first()[0]
    replica = replica_as_of(spark, base, taken_ms)
    c = copy.select("id", *[F.col(x).alias("c_" + x) for x in IMAGE_COLUMNS])
    r = replica.select("id", *[F.col(x).alias("r_" + x) for x in IMAGE_COLUMNS], F.lit(True).alias("_in_r"))
    c = c.withColumn("_in_c", F.lit(True))
    both = c.join(r, "id", "full_outer")
    diff = F.array_compact(F.array(*[
        F.when(~F.col("c_" + x).eqNullSafe(F.col("r_" + x)), F.lit(x)) for x in IMAGE_COLUMNS
    ]))
    status = (
        F.when(F.col("_in_r").isNull(), "missing_in_replica")
        .when(F.col("_in_c").isNull(), "missing_in_snapshot")
        .when(F.size(diff) > 0, "different")
    )
    out = both.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select(
        "id", "status",
        F.when(F.col("status") == "different", F.array_sort(diff)).otherwise(F.array().cast("array<string>"))
        .alias("diff_columns"),
    )


@utc_query
def orders_with_customer_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each new order with its purchaser's customer row as it stood when the order was committed.

    An as-of join: orders and customer effects are put in one sequence per
    customer id ordered by lsn (orders before effects of the same lsn), and
    each order carries forward the latest effect before it. The sequence is
    bucketed by lsn, so a customer with very many orders is still split.
    """
    orders = events(spark, base, [ORDERS_TOPIC], images=True, source=True).where(
        (F.col("op") == "c") & F.col("lsn").isNotNull()
    )
    orders = orders.select(image_id(F.col("after")).alias("order_id"), "lsn",
                           json_int(F.col("after").getItem("purchaser")).alias("purchaser"))
    orders = orders.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id", "lsn"])
    eff = row_effects(customer_events(spark, base), columns=["email", "last_name"])
    effect_rows = eff.select(
        F.col("id"), "lsn", F.lit(1).alias("_tag"),
        F.struct("lsn", "is_set", "email", "last_name").alias("_eff"),
        F.lit(None).cast("bigint").alias("order_id"),
    )
    order_rows = orders.select(
        F.col("purchaser").alias("id"), "lsn", F.lit(0).alias("_tag"),
        F.lit(None).cast("struct<lsn:bigint,is_set:boolean,email:string,last_name:string>").alias("_eff"),
        "order_id",
    )
    seq = with_prior_max(effect_rows.unionByName(order_rows), ["id"], ["lsn", "_tag"], "_eff", "_state",
                         width=LSN_WIDTH)
    out = seq.where(F.col("_tag") == 0)
    live = F.coalesce(F.col("_state.is_set"), F.lit(False))
    return out.select(
        "order_id", F.col("lsn").alias("order_lsn"), F.col("id").alias("purchaser"),
        F.when(live, F.col("_state.email")).alias("customer_email"),
        F.when(live, F.col("_state.last_name")).alias("customer_last_name"),
    )


@utc_query
def stock_level_as_of(spark: SparkSession, base: str, as_of: str = "2025-03-17 00:00:00") -> DataFrame:
    """Stock on hand per warehouse and product at ``as_of``, from the stock change log."""
    ev = customer_events(spark, base, STOCK_TOPIC).where(F.col("source_ts_ms") <= F.lit(_ms(as_of)))
    before, after = F.col("before"), F.col("after")

    def key(img):
        return F.struct(json_int(img.getItem("warehouse_id")).cast("int").alias("warehouse_id"),
                        json_int(img.getItem("product_id")).alias("product_id"))

    set_eff = F.when(after.isNotNull(), F.struct(key(after).alias("k"), F.lit(True).alias("is_set"),
                                                 json_int(after.getItem("quantity")).cast("int").alias("quantity")))
    rem_eff = F.when((F.col("op") == "d") & before.isNotNull(),
                     F.struct(key(before).alias("k"), F.lit(False).alias("is_set"),
                              F.lit(None).cast("int").alias("quantity")))
    eff = ev.select("lsn", F.explode(F.array(set_eff, rem_eff)).alias("e")).where(F.col("e").isNotNull())
    eff = eff.select("e.k.warehouse_id", "e.k.product_id", "lsn", "e.is_set", "e.quantity").where(
        F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull()
    )
    state = latest_state(eff, by=["warehouse_id", "product_id"], columns=["quantity"])
    return present_rows(state, by=["warehouse_id", "product_id"], columns=["quantity"])


@utc_query
def bootstrap_replica_from_snapshot(spark: SparkSession, base: str, version: int = 1, path: str | None = None) -> DataFrame:
    """Seed the replica from a full copy, then apply only the events committed after the copy."""
    copy = version_rows(spark, base, "customer_snapshots", version)
    taken_ms = copy.agg(F.max(F.unix_millis("taken_at"))).first()[0]
    ev = customer_events(spark, base).where(F.col("source_ts_ms") > F.lit(taken_ms))
    # Rows of the copy have no log position, so every change from the log outranks them.
    seed = copy.select("id", F.lit(None).cast("bigint").alias("lsn"), F.lit(True).alias("is_set"), *IMAGE_COLUMNS)
    return merge_replica(row_effects(ev).unionByName(seed), path)


@utc_query
def dedupe_redeliveries(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Each change event once: the copy at the smallest (partition, offset) and the number of copies."""
    ev = events(spark, base, images=False, source=False, digest=True)
    groups = distinct_events(ev, [], extra=[F.min(F.struct("partition", "offset")).alias("_first")])
    return write_table(groups.select("topic", "_first.partition", "_first.offset", "copies"), "distinct-events", path)


def latest_records(recs: DataFrame) -> DataFrame:
    """Each key's latest record per partition, as text; deleted keys and records without a key are left out.

    The latest records are found without their values, which are then fetched by place.
    """
    recs = with_places(recs.where(F.col("key").isNotNull()))
    record = F.struct("offset", F.col("value").isNotNull().alias("is_set"), "_file", "_row").alias("record")
    latest = recs.select("topic", "partition", "key", record).groupBy("topic", "partition", "key").agg(F.max("record").alias("last"))
    return rows_at(recs, latest.select("last.*").where("is_set").select("_file", "_row")).select(
        "topic", "partition", utf8_text(F.col("key")).alias("key"), "offset", utf8_text(F.col("value")).alias("value"))


@utc_query
def compact_topic(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The log as key-based compaction leaves it: each key's latest record per partition, deleted keys dropped."""
    return write_table(latest_records(records(spark, base)), "compacted-log", path, ["topic"], gather=False)
