"""Sessions per key and late-insert drops agree with a row-by-row computation."""

from changeflow.plans.activity import change_bursts_per_key
from changeflow.plans.inserts import late_insert_drops
from test_capture_and_lineage import exact


def test_bursts_match_row_by_row_sessions(spark, sf001):
    rows = exact(sf001, """SELECT DISTINCT key, value, event_ms,
        CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN TRY_CAST(json_extract_string(p, '$.after.id') AS BIGINT)
             ELSE TRY_CAST(json_extract_string(p, '$.before.id') AS BIGINT) END AS id
        FROM events WHERE topic = 'shopdb.inventory.customers' AND event_ms IS NOT NULL""")
    by_id = {}
    for _, _, ms, i in rows:
        if i is not None:
            by_id.setdefault(i, []).append(ms)
    want = set()
    for i, times in by_id.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last >= 30_000:
                want.add((i, start, last + 30_000, n))
                start, n = t, 0
            last, n = t, n + 1
        want.add((i, start, last + 30_000, n))
    got = {(r.id, int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000), r.events)
           for r in change_bursts_per_key(spark, sf001).collect()}
    assert got == want


def test_late_drops_match_a_record_by_record_watermark(spark, sf001):
    rows = exact(sf001, """SELECT DISTINCT "partition", "offset", epoch_ms("timestamp") AS arrival, event_ms
        FROM events WHERE topic = 'shopdb.inventory.customers' AND op = 'c' AND event_ms IS NOT NULL""")
    rows.sort(key=lambda r: (r[2], r[0], r[1]))
    want, seen = set(), None
    for part, off, _, ms in rows:
        if seen is not None and ms - ms % 10_000 + 10_000 <= seen - 10_000:
            want.add((part, off))
        seen = ms if seen is None else max(seen, ms)
    got = {(r.partition, r.offset) for r in late_insert_drops(spark, sf001).collect()}
    assert got == want
