"""Whole transactions, customer totals and erasure, against row-by-row computations over made-up logs."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from changeflow.plans import erasure, replicas
from changeflow.plans.common import CUSTOMERS_TOPIC, ORDERS_TOPIC, TRANSACTION_TOPIC
from changeflow.schemas import RECORD_SCHEMA
from changeflow.streaming import totals
from helpers import normalised, record

ONCE = {"availableNow": True}


def write_files(spark, folder, rows, files, first=0):
    """Deal records over files that a stream reads one by one."""
    for i in range(files):
        name = os.path.join(folder, f"part-{first + i:03d}")
        spark.createDataFrame(rows[i::files], RECORD_SCHEMA).coalesce(1).write.parquet(name)


def change(op, before, after, lsn, topic=CUSTOMERS_TOPIC, key=None, transaction=None, **more):
    source = {"schema": "inventory", "table": topic.rsplit(".", 1)[1], "lsn": lsn, "ts_ms": lsn * 1000}
    payload = {"before": before, "after": after, "source": source, "op": op, "ts_ms": lsn * 1000, "transaction": transaction}
    return record({"payload": payload, **more}, topic, key or {"id": (after or before or {}).get("id")}, offset=lsn, ts_ms=lsn * 1000)


def shop_log(rng, size=300):
    """Made-up customers and orders that are created, edited, moved and deleted; some records twice; in no order."""
    rows, state = [], {CUSTOMERS_TOPIC: {}, ORDERS_TOPIC: {}}
    for lsn in range(1, size):
        topic = rng.choice(list(state))
        table, key = state[topic], rng.randrange(12)
        if topic == CUSTOMERS_TOPIC:
            new = {"id": key, "first_name": f"a{lsn}", "last_name": "b", "email": f"{lsn}@mail.test", "phone": None}
        else:
            new = {"id": key, "order_date": rng.choice([None, *range(100, 104)]), "purchaser": rng.choice([None, *range(12)]), "quantity": rng.choice([None, -2, 5]), "product_id": 1}
        old = table.get(key)
        if old and rng.random() < 0.3:
            rows.append(change("d", table.pop(key), None, lsn, topic))
        elif old and rng.random() < 0.3:
            new["id"] = rng.randrange(12, 16)
            rows.append(change("u", table.pop(key), new, lsn, topic))
            table[new["id"]] = new
        else:
            rows.append(change("u" if old else "c", old, new, lsn, topic))
            table[key] = new
    rows += rng.sample(rows, size // 10)
    rng.shuffle(rows)
    return rows, state[CUSTOMERS_TOPIC], state[ORDERS_TOPIC]


def test_a_merge_that_is_run_again_changes_nothing(spark, workdir):
    table = totals.KeyedTable(f"{workdir}/table", "id bigint, n bigint", ["id"], 3)
    add = lambda new: lambda rows: rows.unionByName(new).groupBy("id").agg(F.sum("n").alias("n"))
    for epoch, ids in enumerate([[1, 2, 3, 4], [2, 9], [], [4]]):
        new = spark.createDataFrame([(i, 1) for i in ids], "id bigint, n bigint")
        for _ in range(2):
            table.merge(new, epoch, add(new))
    assert {tuple(r) for r in table.read(spark).collect()} == {(1, 1), (2, 2), (3, 1), (4, 2), (9, 1)}
    assert {tuple(r) for r in table.read(spark, before=1).collect()} == {(i, 1) for i in (1, 2, 3, 4)}


def transaction_log():
    """Made-up transactions: whole, a part missing, a wrong number, no marker, a second marker, copies of events."""
    rows, whole = [], set()
    for n, (orders, markers) in enumerate([((1, 2, 3), (3,)), ((1, 3), (3,)), ((1, 3), (2,)), ((1,), ()), ((1, 2, 2, 1), (2, 2)), ((2, 3), (2,)), ((1,), (4, 1)), (tuple(range(1, 40)), (39,))]):
        for i, order in enumerate(orders):
            image = {"id": order, "first_name": None}
            rows.append(change("u", image, image, 1000 * n + order, transaction={"id": f"t{n}", "total_order": order, "data_collection_order": 1}))
        rows += [record({"status": status, "id": f"t{n}", "event_count": count}, TRANSACTION_TOPIC, offset=900 + n) for count in markers for status in ("BEGIN", "END")]
        if set(orders) in [set(range(1, m + 1)) for m in markers]:
            whole |= {(f"t{n}", order) for order in orders}
    return [*rows, change("c", None, {"id": 5}, 77_000)], whole


def test_erasure_keeps_replicas_and_everything_else(spark, workdir):
    rows, customers, _ = shop_log(random.Random(8))
    odd = {"id": 3, "first_name": "Zoë \"Z\"", "email": None, "extra": {"n": [1.5, True, None]}, "big": 12345678901234567890}
    rows += [change("u", odd, odd, 0, schema={"a": [1, {"b": None}]}), record("not json", key={"id": 20}, offset=9001), record("{} x", offset=9002),
             record(None, key={"id": 1}, offset=9003), change("c", None, {"id": 50, "first_name": "x", "email": "y"}, 600), change("d", {"id": 50, "first_name": "x"}, None, 601),
             record("not json", key={"id": 50}, offset=9004)]
    folder = f"{workdir}/base"
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{folder}/change_records.parquet")
    new = f"{workdir}/new/change_records.parquet"
    out = {r.offset: r for r in erasure.erase_deleted_customers(spark, folder, new).collect()}
    gone = {r.id for r in erasure.erased_ids(replicas.customer_events(spark, folder)).collect()}
    assert 50 in gone and not gone & set(customers)
    for raw in {r[4]: r for r in rows if r[2] == CUSTOMERS_TOPIC}.values():
        if raw[4] in (9002, 9004):
            assert raw[4] not in out
            continue
        row = out.pop(raw[4])
        if raw[1] is None or raw[1] == b"not json":
            assert row.value == (raw[1] and raw[1].decode()) and not row.erased
            continue
        want, hit = json.loads(raw[1]), False
        for image in (want["payload"]["before"], want["payload"]["after"]):
            if image and image["id"] in gone:
                hit = True
                image.update({c: "erased" for c in erasure.PERSONAL if image.get(c) is not None})
        assert (json.loads(row.value), row.erased) == (want, hit)
    assert not out
    assert normalised(replicas.replica_as_of(spark, f"{workdir}/new").collect()) == normalised(replicas.replica_as_of(spark, folder).collect())
