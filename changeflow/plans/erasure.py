"""Removing personal data of deleted customers from the change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.envelope import decode_records, image_id
from changeflow.functions.scalars import json_int, utf8_text
from changeflow.operators.replica import latest_state, row_effects
from changeflow.plans.common import CUSTOMERS_TOPIC, records
from changeflow.plans.replicas import customer_events, follow_links
from changeflow.session import run_dir, utc_query, write_table
from changeflow.sources.records import rows_at, with_places

PERSONAL = ("first_name", "last_name", "email", "phone")
_RECORD = ["partition", "offset"]


def erased_ids(events: DataFrame) -> DataFrame:
    """Ids whose row was deleted, or moved (in any number of steps) to an id whose row was deleted."""
    carried = ["op", "target"]
    state = latest_state(row_effects(events.withColumn("target", image_id(F.col("after"))), [], keep=carried), columns=carried)
    gone = state.where("not is_set").select("id", "op", "target")
    deleted = gone.where("op = 'd'").select("id")
    moved = follow_links(gone.where("op <> 'd' and target is not null").select(F.col("id").alias("src"), F.col("target").alias("dst")))
    return deleted.unionByName(moved.join(deleted.withColumnRenamed("id", "final_id"), "final_id", "left_semi").select("id"))


def _members(value: Column) -> Column:
    """The members of a JSON object given as a variant."""
    return F.variant_get(value, "$", "map<string,variant>")


def erase_images(value: Column, before: Column, after: Column, columns: Sequence[str] = PERSONAL, text: str = "erased") -> Column:
    """The envelope text ``value`` with ``columns`` replaced in its before and after image where these flags are true.

    Nulls stay null and all other members keep their types and values.
    """
    erased = F.parse_json(F.lit(f'"{text}"'))

    def image(row: Column) -> Column:
        hidden = lambda name, v: F.when(name.isin(*columns) & ~F.is_variant_null(v), erased).otherwise(v)
        return F.to_variant_object(F.transform_values(_members(row), hidden))

    def payload(name: Column, v: Column) -> Column:
        return F.when((name == "before") & before, image(v)).when((name == "after") & after, image(v)).otherwise(v)

    def top(name: Column, v: Column) -> Column:
        return F.when(name == "payload", F.to_variant_object(F.transform_values(_members(v), payload))).otherwise(v)

    return F.to_json(F.transform_values(_members(F.parse_json(value)), top))


def erase_rows(recs: DataFrame, erased: DataFrame) -> DataFrame:
    """The records of one topic without personal data of the ``erased`` ids, each (partition, offset) once.

    Adds ``erased``: whether an image was changed. A value that is no change event
    can't be cleaned, so it stays only if its key names an id that isn't erased.
    Which images to change is found on narrow rows; the values themselves are
    shuffled once, by their place in the files, so a busy customer burdens no task.
    """
    placed = with_places(recs)
    places = placed.select(*_RECORD, F.struct("_file", "_row").alias("at")).groupBy(*_RECORD).agg(F.min("at").alias("at"))
    seen = decode_records(recs, images=True, source=False).select(
        *_RECORD, "is_event", (F.col("status") == "tombstone").alias("tombstone"), image_id(F.col("before")).alias("before"),
        image_id(F.col("after")).alias("after"), json_int(F.get_json_object("key", "$.id")).alias("key_id")).distinct()
    seen = write_table(seen.join(places, _RECORD), "log-images")
    ids = seen.select(*_RECORD, F.explode(F.create_map(*(x for c in ("before", "after", "key_id") for x in (F.lit(c), F.col(c))))).alias("place", "id"))
    hits = ids.join(erased.distinct(), "id").groupBy(*_RECORD).agg(
        *(F.bool_or(F.col("place") == c).alias(f"held_{c}") for c in ("before", "after", "key_id")))
    held = lambda place: F.coalesce(f"held_{place}", F.lit(False))
    marked = seen.join(hits, _RECORD, "left").select(
        "at.*", *((F.col("is_event") & held(c)).alias(f"in_{c}") for c in ("before", "after")),
        (F.col("is_event") | F.col("tombstone") | (F.col("key_id").isNotNull() & ~held("key_id"))).alias("stays"))
    rows = rows_at(placed, marked.where("stays"))
    change = F.col("in_before") | F.col("in_after")
    new = F.when(change, F.encode(erase_images(F.col("value").cast("string"), F.col("in_before"), F.col("in_after")), "UTF-8"))
    return rows.select(*(F.coalesce(new, "value").alias("value") if c == "value" else c for c in recs.columns), change.alias("erased"))


@utc_query
def erase_deleted_customers(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the customers topic as a new log without personal data of deleted customers.

    The new log at ``path`` (default: a new folder) has the columns and topic
    folders of the old one and can take its place: a replica built from either is
    the same.
    """
    # of members with one name the last counts, as everywhere in the decoder
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    log = erase_rows(records(spark, base, [CUSTOMERS_TOPIC]), erased_ids(customer_events(spark, base)))
    path = path or run_dir(spark, "erased-log")
    log.write.partitionBy("topic").parquet(path)
    return spark.read.schema(log.schema).parquet(path).select(*_RECORD, utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"), "erased")
