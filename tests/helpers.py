"""Shared test helpers: building change records and comparing result sets."""

from __future__ import annotations

import datetime as dt
import json
import math


from changeflow.schemas import RECORD_SCHEMA

EPOCH = dt.datetime(1970, 1, 1)


def record(value, topic="shopdb.inventory.customers", key=None, partition=0, offset=0, ts_ms=0):
    """One transport record; ``value`` is text, a dict (serialised) or None (a tombstone)."""
    if isinstance(value, dict):
        value = json.dumps(value)
    if isinstance(key, dict):
        key = json.dumps(key)
    return (
        None if key is None else key.encode("utf-8") if isinstance(key, str) else key,
        None if value is None else value.encode("utf-8") if isinstance(value, str) else value,
        topic, partition, offset, EPOCH + dt.timedelta(milliseconds=ts_ms), 0,
    )


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalised(rows):
    """Rows as a sorted list of tuples of comparable plain values."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
