"""Takeover check, sign-up stream, open windows and stored sketches against row-by-row computations."""

import datetime as dt
import random

from changeflow.plans import accounts
from changeflow.plans.common import CUSTOMERS_TOPIC, ORDERS_TOPIC, events, records
from changeflow.schemas import RECORD_SCHEMA
from helpers import record

HOUR = 3_600_000


def change(op, before, after, lsn, ms, topic=CUSTOMERS_TOPIC):
    source = {"schema": "inventory", "table": topic.rsplit(".", 1)[1], "lsn": lsn, "ts_ms": ms}
    return record({"payload": {"before": before, "after": after, "source": source, "op": op, "ts_ms": ms}}, topic, {"id": after["id"]}, offset=lsn, ts_ms=ms)


def test_orders_after_both_contacts_changed(spark, workdir):
    """Made-up customers, one of them changed all the time; some records come twice, in no order."""
    rng, rows, edits, want = random.Random(5), [], [], set()
    for lsn in range(1, 900):
        who, ms = rng.choice([1, 1, 1, 2, 3, 4]), lsn * HOUR
        lsn <<= 30
        if rng.random() < 0.25:
            rows.append(change("c", None, {"id": lsn, "purchaser": who}, lsn, ms, ORDERS_TOPIC))
            last = {c: max(((at, t) for w, c2, at, t in edits if (w, c2) == (who, c)), default=None) for c in ("email", "phone")}
            if all(last.values()) and all(ms - t <= 24 * HOUR for _, t in last.values()):
                want.add((lsn, lsn, who, last["email"][0], last["phone"][0]))
        else:
            pick = lambda: {"id": who, "email": rng.choice(["a", "A", "b"]), **rng.choice([{}, {"phone": None}, {"phone": "1"}])}
            old, new = pick(), pick()
            rows.append(change("u", old, new, lsn, ms))
            edits += [(who, c, lsn, ms) for c in ("email", "phone") if old.get(c) != new.get(c)]
    rows += rows[::9]
    rng.shuffle(rows)
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{workdir}/change_records.parquet")
    assert {tuple(r) for r in accounts.change_pattern_match(spark, workdir).collect()} == want
