"""Change capture from table copies: snapshot reads, version diffs and their checks.

Comparing two full copies of a table is the batch way to capture changes: a
full outer join on the key finds rows only in the new copy (inserts), only in
the old one (deletes) and in both with different values (updates). It sees
net changes only; a row inserted and deleted between two copies is invisible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.encode import envelope_descriptor, envelope_value, image_struct, key_json
from changeflow.operators.hashtree import depth_for, differing_ranges, hash_tree, rows_in
from changeflow.schemas import CUSTOMER_ROW, REQUIRED_COLUMNS, STOCK_ROW
from changeflow.session import run_dir, utc_query, write_table
from changeflow.sources.records import read_table
from changeflow.streaming.sinks import change_log_publish_sink

CUSTOMER_KEY = ["id"]
CUSTOMER_VALUES = ["first_name", "last_name", "email", "phone"]
STOCK_KEY = ["warehouse_id", "product_id"]
STOCK_VALUES = ["quantity"]

TABLES = {
    "customers": ("customer_snapshots", CUSTOMER_KEY, CUSTOMER_VALUES, CUSTOMER_ROW),
    "stock": ("stock_snapshots", STOCK_KEY, STOCK_VALUES, STOCK_ROW),
}

# Which source table each table of copies was taken from: (schema, table).
COPIED_FROM = {("inventory", "customers"): "customers", ("inventory", "stock"): "stock"}


@utc_query
def version_rows(spark: SparkSession, base: str, table: str, version: int) -> DataFrame:
    """The distinct rows of one copy (``version``) of a copied table, with ``taken_at``."""
    snaps = read_table(spark, base, table).where(F.col("version") == F.lit(version))
    return snaps.drop("version").distinct()


def version_time_ms(spark: SparkSession, base: str, table: str, version: int) -> int | None:
    """The copy time of ``version`` in epoch milliseconds: one scalar, read once."""
    snaps = read_table(spark, base, table).where(F.col("version") == F.lit(version))
    return snaps.agg(F.max(F.unix_millis("taken_at"))).first()[0]


def diff_versions(old: DataFrame, new: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Classify every key of two copies: ``c``, ``d``, ``u`` or ``same``.

    Returns ``(*key, op, before_<v>..., after_<v>...)``. Values compare exactly,
    with null equal to null.
    """
    o = old.select(*key, *[F.col(v).alias("before_" + v) for v in values], F.lit(True).alias("_in_old"))
    n = new.select(*key, *[F.col(v).alias("after_" + v) for v in values], F.lit(True).alias("_in_new"))
    both = o.join(n, list(key), "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & F.col("before_" + v).eqNullSafe(F.col("after_" + v))
    op = (
        F.when(F.col("_in_old").isNull(), "c")
        .when(F.col("_in_new").isNull(), "d")
        .when(~same, "u")
        .otherwise("same")
    )
    return both.withColumn("op", op).drop("_in_old", "_in_new")


@utc_query
def capture_changes(spark: SparkSession, base: str, table: str, old: int, new: int) -> DataFrame:
    """Change events between two copies of ``table`` (customers or stock), with ``ts_ms``."""
    source, key, values, _ = TABLES[table]
    diff = diff_versions(version_rows(spark, base, source, old), version_rows(spark, base, source, new), key, values)
    return _differences(diff, key, values, version_time_ms(spark, base, source, new))


def _differences(diff: DataFrame, key: Sequence[str], values: Sequence[str], ts_ms: int | None) -> DataFrame:
    images = [f"{side}_{v}" for side in ("before", "after") for v in values]
    return diff.where(F.col("op") != "same").select(*key, "op", *images, F.lit(ts_ms).cast("bigint").alias("ts_ms"))


@utc_query
def copy_diff_by_hash_tree(spark: SparkSession, base: str, table: str = "customers", old: int = 1, new: int = 2) -> DataFrame:
    """The events of :func:`capture_changes`, found without joining what is equal in both copies.

    Each copy is summed up in a stored tree of hashes. Only rows in ranges whose
    hashes differ are shuffled and joined, so the cost of the join follows the
    number of changes and not the size of the table.
    """
    source, key, values, _ = TABLES[table]
    copies = [read_table(spark, base, source).where(F.col("version") == F.lit(v)).select(*key, *values) for v in (old, new)]
    depth = depth_for(max(c.count() for c in copies))
    trees = [write_table(hash_tree(c, key, values, depth), "hash-tree", by=["level"]) for c in copies]
    ranges = write_table(differing_ranges(*trees, depth), "differing-ranges")
    diff = diff_versions(*(rows_in(c, key, ranges, depth).distinct() for c in copies), key, values)
    return _differences(diff, key, values, version_time_ms(spark, base, source, new))


@utc_query
def change_capture(spark: SparkSession, base: str, old: int = 1, new: int = 2) -> DataFrame:
    """Insert, update and delete events of the customers table between two copies."""
    return capture_changes(spark, base, "customers", old, new)


@utc_query
def stock_change_capture(spark: SparkSession, base: str, old: int = 1, new: int = 2) -> DataFrame:
    """Insert, update and delete events of the stock table (key warehouse and product) between two copies."""
    return capture_changes(spark, base, "stock", old, new)


@utc_query
def snapshot_reads(spark: SparkSession, base: str, table: str, version: int) -> DataFrame:
    """Every distinct row of one copy as an ``r`` event (``after_*`` columns, ``ts_ms``)."""
    source, key, values, _ = TABLES[table]
    rows = version_rows(spark, base, source, version)
    ts_ms = F.lit(version_time_ms(spark, base, source, version)).cast("bigint").alias("ts_ms")
    return rows.select(*key, F.lit("r").alias("op"), *[F.col(v).alias("after_" + v) for v in values], ts_ms)


@utc_query
def initial_snapshot(spark: SparkSession, base: str, version: int = 1) -> DataFrame:
    """Every existing row of one customers copy as a snapshot-read event."""
    return snapshot_reads(spark, base, "customers", version)


@utc_query
def snapshot_diff_summary(spark: SparkSession, base: str, versions: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Inserts, updates, deletes and unchanged keys between consecutive copies of each table.

    All copies of a table are grouped by key once; a key's rows are then compared side by side.
    """
    parts = []
    for table, (source, key, values, _) in TABLES.items():
        row = F.struct(*values)
        copies = [F.max(F.when(F.col("version") == v, row)).alias(f"row_{v}") for v in versions]
        keys = read_table(spark, base, source).where(F.col("version").isin(*versions)).groupBy(*key).agg(*copies)
        pairs = []
        for old, new in zip(versions, versions[1:]):
            a, b = F.col(f"row_{old}"), F.col(f"row_{new}")
            both = a.isNotNull() & b.isNotNull()
            pairs.append(F.struct(
                F.lit(old).alias("from_version"), F.lit(new).alias("to_version"),
                F.count_if(a.isNull() & b.isNotNull()).alias("inserts"), F.count_if(both & (a != b)).alias("updates"),
                F.count_if(a.isNotNull() & b.isNull()).alias("deletes"), F.count_if(both & (a == b)).alias("unchanged")))
        parts.append(keys.agg(F.array(*pairs).alias("pairs")).select(F.lit(table).alias("table_name"), F.inline("pairs")))
    return parts[0].unionByName(parts[1])


@utc_query
def snapshot_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Per table copy: rows, distinct rows, distinct keys and keys carrying conflicting rows."""
    parts = []
    for table, (source, key, values, _) in TABLES.items():
        snaps = read_table(spark, base, source).select("version", *key, *values, "taken_at")
        totals = snaps.groupBy("version").agg(F.count(F.lit(1)).alias("rows"))
        per_key = snaps.distinct().groupBy("version", *key).agg(F.count(F.lit(1)).alias("_n"))
        keys = per_key.groupBy("version").agg(
            F.sum("_n").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when(F.col("_n") >= 2, True)).alias("conflicting_keys"),
        )
        parts.append(totals.join(keys, "version").select(
            F.lit(table).alias("table_name"), F.col("version").cast("int").alias("version"), "rows",
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"), "distinct_keys", "conflicting_keys",
        ))
    return parts[0].unionByName(parts[1])


def _envelope(table: str, topic: str, events: DataFrame, schema_name: str = "inventory",
              key_order: Sequence[str] | None = None) -> DataFrame:
    """Keyed envelope records for capture events of ``table`` on ``topic``.

    The message key is the JSON object of the key columns in ``key_order``.
    """
    _, key, values, row = TABLES[table]
    with_keys = events
    for k in key:
        with_keys = with_keys.withColumn("before_" + k, F.when(F.col("op").isin("u", "d"), F.col(k)))
        with_keys = with_keys.withColumn("after_" + k, F.when(F.col("op") != "d", F.col(k)))
    for v in values:
        if "before_" + v not in with_keys.columns:
            with_keys = with_keys.withColumn("before_" + v, F.lit(None))
    payload = F.struct(
        image_struct("before_", row, F.col("op").isin("u", "d")).alias("before"),
        image_struct("after_", row, F.col("op") != "d").alias("after"),
        F.struct(F.lit(schema_name).alias("schema"), F.lit(table).alias("table"),
                 F.col("ts_ms").alias("ts_ms")).alias("source"),
        F.col("op").alias("op"),
        F.col("ts_ms").alias("ts_ms"),
        F.lit(None).cast("struct<id:string,total_order:bigint,data_collection_order:bigint>").alias("transaction"),
    )
    descriptor = envelope_descriptor(topic, with_keys.select(payload.alias("p")).schema["p"].dataType, REQUIRED_COLUMNS[table])
    return with_keys.select(
        F.lit(topic).alias("topic"),
        key_json(key_order or key).alias("key"),
        "op", "ts_ms",
        envelope_value(descriptor, payload).alias("value"),
    )


@utc_query
def change_log_publish(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Customer change events between copies 1 and 2, encoded and appended to the customers topic."""
    events = change_capture(spark, base, 1, 2).hint("rebalance")  # evens out the files while rows are still narrow
    recs = _envelope("customers", "shopdb.inventory.customers", events).select("topic", "key", "value")
    root = root or run_dir(spark, "change-log")
    change_log_publish_sink(recs, root)
    return spark.read.parquet(root).select("topic", "key", "value")


@utc_query
def capture_to_topics(
    spark: SparkSession, base: str, include: Sequence[str] = ("inventory",), root: str | None = None
) -> DataFrame:
    """Act as the capture: snapshot reads of copy 1, then the changes between later copies, per topic.

    Only captured tables with copies and a schema in ``include`` are
    published. Each topic's records are appended in ``ts_ms`` order, so the
    snapshot reads come before the first change.
    """
    # The catalog of captured tables holds one row per table.
    catalog = read_table(spark, base, "captured_tables").where(F.col("schema_name").isin(*include))
    targets = [(r["schema_name"], r["table_name"], r["topic"], list(r["key_columns"]))
               for r in catalog.select("schema_name", "table_name", "topic", "key_columns").collect()]
    root, published = root or run_dir(spark, "capture"), False
    for schema_name, table_name, topic, key_columns in sorted(targets):
        table = COPIED_FROM.get((schema_name, table_name))
        if table is None:
            continue
        source = TABLES[table][0]
        versions = [r[0] for r in read_table(spark, base, source).select("version").distinct().orderBy("version").collect()]
        events = snapshot_reads(spark, base, table, versions[0])
        for old, new in zip(versions, versions[1:]):
            events = events.unionByName(capture_changes(spark, base, table, old, new), allowMissingColumns=True)
        # All events of one copy share its time, so the key is part of the sort:
        # range partitioning can then split a large snapshot read across tasks.
        events = events.orderBy("ts_ms", *key_columns)
        _envelope(table, topic, events, schema_name, key_columns).drop("topic").write.mode("append").parquet(f"{root}/topic={topic}")
        published = True
    if not published:
        return spark.createDataFrame([], "topic string, key string, op string, ts_ms bigint, value string")
    return spark.read.parquet(root).select("topic", "key", "op", "ts_ms", "value")
