"""Streaming behaviour: watermark, late rows and restart; micro-batch splits; encode/decode round trip."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changeflow.functions.encode import key_json
from changeflow.plans.fields import customer_row_images, encode_customer_events
from changeflow.plans.replicas import current_state_replica
from helpers import normalised, record

ONCE = {"availableNow": True}
SCHEMA = "_id string, window struct<start: timestamp, end: timestamp>, count bigint"


def write_batch(folder, n, seconds):
    """One Parquet file of insert records at the given event times, with a later mtime than the last."""
    rows = [record({"payload": {"op": "c", "ts_ms": int(s * 1000)}}, offset=n * 100 + i) for i, s in enumerate(seconds)]
    table = pa.table({
        "key": pa.array([r[0] for r in rows], pa.binary()), "value": pa.array([r[1] for r in rows], pa.binary()),
        "topic": [r[2] for r in rows], "partition": pa.array([r[3] for r in rows], pa.int32()),
        "offset": pa.array([r[4] for r in rows], pa.int64()), "timestamp": [r[5] for r in rows],
        "timestampType": pa.array([r[6] for r in rows], pa.int32()),
    })
    path = os.path.join(folder, f"batch-{n:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


def split_log(spark, base, folder, parts=5, only=None):
    """The customers topic of a stored log as several files, for a stream of several micro-batches.

    ``only`` limits which of the ``parts`` files are written now (others can follow later).
    """
    recs = spark.read.parquet(os.path.join(base, "change_records.parquet")).where(
        F.col("topic") == "shopdb.inventory.customers"
    )
    bounds = recs.agg(F.min("timestamp"), F.max("timestamp")).first()
    span = (bounds[1] - bounds[0]) / parts
    for i in (only if only is not None else range(parts)):
        lo, hi = bounds[0] + span * i, bounds[0] + span * (i + 1)
        part = recs.where((F.col("timestamp") >= lo) & ((F.col("timestamp") < hi) | F.lit(i == parts - 1)))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
        for name in os.listdir(os.path.join(folder, f"part-{i}")):
            if name.endswith(".parquet"):
                path = os.path.join(folder, f"part-{i}", name)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_encode_then_decode_gives_back_the_events(spark, sf001):
    recs = spark.read.parquet(os.path.join(sf001, "change_records.parquet")).where(
        F.col("topic") == "shopdb.inventory.customers"
    )
    rows = customer_row_images(recs).where(F.col("kind").isNotNull())
    encoded = encode_customer_events(rows)
    back = encoded.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "topic", "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    cols = [c for c in rows.columns if c not in ("topic", "partition", "offset")]
    again = customer_row_images(back)
    assert normalised(again.select(*cols).collect()) == normalised(rows.select(*cols).collect())
    sample = json.loads(encoded.first().value)
    assert set(sample) == {"schema", "payload"} and "before" in sample["payload"]


def test_key_json_keeps_column_order(spark):
    df = spark.createDataFrame([(2, 7)], "warehouse_id int, product_id long")
    assert df.select(key_json(["warehouse_id", "product_id"]).alias("k")).first().k == \
        '{"warehouse_id":2,"product_id":7}'
