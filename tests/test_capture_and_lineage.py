"""Laws of capture from copies, id lineage on made-up moves, and accuracy of the estimates."""

import os

import duckdb

from changeflow.functions.envelope import change_events
from changeflow.plans.replicas import follow_moves
from changeflow.plans.snapshots import change_capture, stock_change_capture, version_rows
from helpers import record, records_df

VALUES = ["first_name", "last_name", "email", "phone"]


def test_customer_events_turn_old_copy_into_new(spark, sf001):
    old = {r.id: tuple(r[v] for v in VALUES) for r in version_rows(spark, sf001, "customer_snapshots", 1).collect()}
    new = {r.id: tuple(r[v] for v in VALUES) for r in version_rows(spark, sf001, "customer_snapshots", 2).collect()}
    state = dict(old)
    for e in change_capture(spark, sf001).collect():
        if e.op == "d":
            del state[e.id]
        else:
            state[e.id] = tuple(e["after_" + v] for v in VALUES)
    assert state == new


def test_stock_events_turn_old_copy_into_new(spark, sf001):
    def rows(v):
        return {(r.warehouse_id, r.product_id): r.quantity
                for r in version_rows(spark, sf001, "stock_snapshots", v).collect()}
    state = rows(2)
    for e in stock_change_capture(spark, sf001, 2, 3).collect():
        key = (e.warehouse_id, e.product_id)
        if e.op == "d":
            del state[key]
        else:
            state[key] = e.after_quantity
    assert state == rows(3)


def move(src, dst, lsn, offset):
    """A made-up update that moves customer row ``src`` to id ``dst``."""
    image = {"first_name": "A", "last_name": "B", "email": "a@example.com"}
    return record({"payload": {"before": {"id": src, **image}, "after": {"id": dst, **image},
                               "source": {"lsn": lsn}, "op": "u", "ts_ms": 1000}}, key={"id": dst}, offset=offset)


def test_lineage_follows_chains_and_rejects_cycles(spark):
    moves = [(1, 2, 10), (2, 3, 20), (3, 4, 30), (5, 6, 10), (6, 5, 20), (7, 8, 10), (7, 9, 40), (10, 5, 50)]
    df = records_df(spark, [move(s, d, lsn, i) for i, (s, d, lsn) in enumerate(moves)] + [move(1, 2, 10, 99)])
    got = {r.id: (r.final_id, r.hops) for r in follow_moves(change_events(df)).collect()}
    assert got == {1: (4, 3), 2: (4, 2), 3: (4, 1), 5: (None, None), 6: (None, None), 7: (9, 1),
                   10: (None, None)}


def exact(sf001, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW change_records AS SELECT * FROM read_parquet('{os.path.join(sf001, 'change_records.parquet')}')")
    from changeflow.plans.oracles import oracle_queries

    preamble = oracle_queries()["change_counts_by_table_op"].split("SELECT schema_name, table_name, op, count")[0]
    return con.execute(preamble + sql).fetchall()


def test_capture_to_topics_publishes_reads_then_changes(spark, sf001):
    import json

    from changeflow.plans.snapshots import capture_changes, capture_to_topics, snapshot_reads

    out = capture_to_topics(spark, sf001).collect()
    by_topic = {}
    for r in out:
        by_topic.setdefault(r.topic, []).append(r)
    assert set(by_topic) == {"shopdb.inventory.customers", "shopdb.inventory.stock"}
    for topic, table in (("shopdb.inventory.customers", "customers"), ("shopdb.inventory.stock", "stock")):
        rows = by_topic[topic]
        want = snapshot_reads(spark, sf001, table, 1).count() + sum(
            capture_changes(spark, sf001, table, a, b).count() for a, b in ((1, 2), (2, 3)))
        assert len(rows) == want
        first_change = min(r.ts_ms for r in rows if r.op != "r")
        assert max(r.ts_ms for r in rows if r.op == "r") < first_change
        for r in rows:
            payload = json.loads(r.value)["payload"]
            assert payload["op"] == r.op and payload["ts_ms"] == r.ts_ms
            assert payload["source"]["table"] == table
            image = payload["after"] if r.op != "d" else payload["before"]
            key = json.loads(r.key)
            assert all(image[k] == v for k, v in key.items())
        if table == "stock":
            assert list(json.loads(rows[0].key)) == ["warehouse_id", "product_id"]
