"""Decoding rules for malformed and partial change records, and the golden insert/update pair."""

import datetime as dt

from changeflow.functions.envelope import decode_records, insert_rows
from changeflow.operators.windows import count_by_window
from helpers import record, records_df

# Made-up records for the test: each value is one edge case of the envelope format.
EDGE_CASES = [
    ('{"payload":{"op":"c","ts_ms":1000}}', ("c", "1000", dt.datetime(1970, 1, 1, 0, 0, 1)), "ok"),
    ('{"payload":{"op":"c","ts_ms":"1000"}}', ("c", "1000", dt.datetime(1970, 1, 1, 0, 0, 1)), "ok"),
    ('{"payload":{"op":"c"}}', ("c", None, None), "bad_ts"),
    ('{"payload":{"source":{"ts_ms":5},"op":"c"}}', ("c", None, None), "bad_ts"),
    ('{"payload":{"op":"c","ts_ms":"abc"}}', ("c", "abc", None), "bad_ts"),
    ('{"payload":{"op":"c","ts_ms":""}}', ("c", "", None), "bad_ts"),
    ('{"payload":{"op":"c","ts_ms":9223372036854775807}}', ("c", "9223372036854775807", None), "bad_ts"),
    ('{"payload":{"op":"C","ts_ms":1000}}', None, "bad_op"),
    ('{"payload":{"op":5,"ts_ms":1000}}', None, "no_op"),
    ('{"payload":{"op":{"x":"c"},"ts_ms":1000}}', None, "no_op"),
    ('{"payload":{"op":"u","ts_ms":1000}}', None, "ok"),
    ('{"op":"c","ts_ms":1000}', None, "no_payload"),
    ('{"payload":null}', None, "no_payload"),
    ('{"payload":{"ts_ms":1000}}', None, "no_op"),
    (None, None, "tombstone"),
    ("not json", None, "not_json"),
    ('{"payload":{"op":"c","ts_ms":1000}', None, "not_json"),
    ("", None, "not_json"),
    ('{"payload":{"op":"c","ts_ms":1000}} x', None, "not_json"),
    ('{"payload":{"op":"c","ts_ms":1000}}{"a":1}', None, "not_json"),
    ('{"payload":{"op":"c","ts_ms":1000}},{"payload":{}}', None, "not_json"),
    ('{"payload":{"op":"c","ts_ms":1000}}]', None, "not_json"),
    ('{"payload":{"op":"c","ts_ms":1000}}] any text', None, "not_json"),
    ('{"payload":{"op":"c","ts_ms":1000}}],[{"a":1}', None, "not_json"),
    ('5]', None, "not_json"),
    ("{'payload':{'op':'c','ts_ms':1000}}", None, "not_json"),
    ('{"payload":{"op":"c","ts_ms":NaN}}', None, "not_json"),
    ("5", None, "no_payload"),
    ("[1]", None, "no_payload"),
]


def edge_records(spark):
    rows = [record(v, offset=i) for i, (v, _, _) in enumerate(EDGE_CASES)]
    return records_df(spark, rows)


def test_insert_rows_follow_the_rules(spark):
    got = sorted(
        ((r.offset, (r.op, r.ts_ms, r.ts_s)) for r in insert_rows(edge_records(spark), keep=["offset"]).collect())
    )
    want = sorted((i, exp) for i, (_, exp, _) in enumerate(EDGE_CASES) if exp is not None)
    assert got == want


def test_status_of_every_edge_case(spark):
    got = {r.offset: r.status for r in decode_records(edge_records(spark)).collect()}
    assert got == {i: status for i, (_, _, status) in enumerate(EDGE_CASES)}


def test_invalid_utf8_is_not_json(spark):
    raw = b'{"payload":{"op":"c","ts_ms":1000,"x":"\xff"}}'
    df = records_df(spark, [record(raw)])
    assert decode_records(df).first().status == "not_json"


def test_redelivery_counts_twice_and_missing_time_nowhere(spark):
    rows = [record('{"payload":{"op":"c","ts_ms":1000}}', offset=i) for i in range(2)]
    rows.append(record('{"payload":{"op":"c"}}', offset=3))
    counts = count_by_window(insert_rows(records_df(spark, rows))).collect()
    assert [(r.window.start, r["count"]) for r in counts] == [(dt.datetime(1970, 1, 1), 2)]


# A made-up customer for the golden pair; shapes follow the wire format.
INSERT = {
    "schema": {"type": "struct", "name": "shopdb.inventory.customers.Envelope"},
    "payload": {
        "before": None,
        "after": {"id": 204, "first_name": "Mira", "last_name": "Oduya", "email": "mira@example.com"},
        "source": {"version": "1", "connector": "postgresql", "name": "shopdb", "ts_ms": 1741080599900,
                   "snapshot": "false", "db": "shop", "sequence": '[null,"52100016"]', "schema": "inventory",
                   "table": "customers", "txId": 4411, "lsn": 52100016, "xmin": None},
        "op": "c", "ts_ms": 1741080600250, "transaction": None,
    },
}
UPDATE = {
    "payload": {
        "before": {"id": 204, "first_name": "Mira", "last_name": "Oduya", "email": "mira@example.com"},
        "after": {"id": 204, "first_name": "Mira", "last_name": "Oduya", "email": "mira@example.org"},
        "source": {"ts_ms": 1741080661333, "sequence": '["52103104","52103160"]', "schema": "inventory",
                   "table": "customers", "txId": 4415, "lsn": 52103160},
        "op": "u", "ts_ms": 1741080661750, "transaction": None,
    },
}


def test_golden_pair(spark):
    df = records_df(spark, [record(INSERT, offset=0), record(UPDATE, offset=1)])
    rows = insert_rows(df).collect()
    assert [(r.op, r.ts_ms, r.ts_s) for r in rows] == [
        ("c", "1741080600250", dt.datetime(2025, 3, 4, 9, 30, 0, 250000))
    ]
    counts = count_by_window(insert_rows(df)).collect()
    assert [(r.window.start, r.window.end, r["count"]) for r in counts] == [
        (dt.datetime(2025, 3, 4, 9, 30), dt.datetime(2025, 3, 4, 9, 30, 10), 1)
    ]
    dec = {r.op: r for r in decode_records(df).collect()}
    assert dec["u"].before["email"] == "mira@example.com" and dec["u"].after["email"] == "mira@example.org"
    assert dec["c"].before is None and dec["c"].lsn == 52100016 and dec["u"].tx_id == 4415


def test_console_job_chain_step_by_step(spark):
    """The console job's chain, step by step: bytes to text, payload, fields, time, insert filter."""
    from changeflow.functions.envelope import decode_record, event_time, extract_fields, unwrap_payload
    from changeflow.operators.transforms import filter_operation, project_rename, shape_document

    df = records_df(spark, [record(INSERT, offset=0), record(UPDATE, offset=1), record(None, offset=2)])
    text = project_rename(decode_record(df), ["value"], ["value"])
    fields = extract_fields(unwrap_payload(text))
    rows = filter_operation(event_time(fields)).collect()
    assert [(r.op, r.ts_ms, r.ts_s) for r in rows] == [
        ("c", "1741080600250", dt.datetime(2025, 3, 4, 9, 30, 0, 250000))
    ]
    docs = shape_document(filter_operation(event_time(fields))).collect()
    assert [tuple(d) for d in docs] == [(dt.datetime(2025, 3, 4, 9, 30, 0, 250000),)]


def test_typed_images_follow_the_row_schema(spark):
    from changeflow.operators.transforms import typed_images
    from changeflow.schemas import CUSTOMER_ROW

    df = records_df(spark, [record(UPDATE)])
    ev = typed_images(decode_records(df), CUSTOMER_ROW).first()
    assert ev.before.id == 204 and ev.after.email == "mira@example.org" and ev.after.phone is None


def test_tumbling_window_bounds(spark):
    from changeflow.operators.windows import tumbling_window

    times = [-1, 0, 9999, 10000, 19999, 20000]
    df = spark.createDataFrame([(t,) for t in times], "ms long").selectExpr("timestamp_millis(ms) AS ts_s", "ms")
    got = {r.ms: int(r.window.start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
           for r in tumbling_window(df).collect()}
    assert got == {-1: -10000, 0: 0, 9999: 0, 10000: 10000, 19999: 10000, 20000: 20000}


def test_last_of_repeated_members_counts(spark):
    df = records_df(spark, [record('{"payload":{"op":"c","ts_ms":1,"after":{"id":1,"x":"a","id":2}}}')])
    assert decode_records(df).first().after == {"x": "a", "id": "2"}


def test_invalid_utf8_is_no_insert(spark):
    assert insert_rows(records_df(spark, [record(b'{"payload":{"op":"c","ts_ms":1000,"x":"\xff"}}')])).count() == 0
